-- Units, revenue and selling dates per ISO weekday and hour over all history.
SELECT CAST(isodow(CAST(r.sale_time AS DATE)) AS INTEGER) AS weekday,
  CAST(hour(r.sale_time) AS INTEGER) AS hour,
  CAST(SUM(i.quantity) AS BIGINT) AS units,
  CAST(SUM(i.quantity * i.sold_price) AS DECIMAL(38,2)) AS revenue,
  CAST(COUNT(DISTINCT CAST(r.sale_time AS DATE)) AS BIGINT) AS selling_days
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE r.sale_time IS NOT NULL
GROUP BY 1, 2
