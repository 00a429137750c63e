-- Sale lines by date, hour and product; lines without a receipt time fall in the NULL group.
SELECT CAST(r.sale_time AS DATE) AS sale_date, CAST(hour(r.sale_time) AS INTEGER) AS sale_hour, i.product_id,
  CAST(SUM(i.quantity) AS BIGINT) AS units,
  CAST(SUM(i.quantity * i.sold_price) AS DECIMAL(38,2)) AS revenue,
  CAST(COUNT(*) AS BIGINT) AS line_count
FROM sale_items i
LEFT JOIN receipts r ON i.sale_id = r.sale_id
GROUP BY 1, 2, 3
