-- Sales by month and category with subtotals; a NULL category is a category of its own.
SELECT CASE GROUPING(month, category) WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total' END AS level,
  month, category, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(quantity * sold_price) AS DECIMAL(38,2)) AS revenue,
  COUNT(DISTINCT sale_id) AS receipts
FROM (
  SELECT CAST(DATE_TRUNC('month', r.sale_time) AS DATE) AS month, p.category, i.quantity, i.sold_price, i.sale_id
  FROM sale_items i JOIN receipts r ON i.sale_id = r.sale_id JOIN products p ON i.product_id = p.product_id
  WHERE r.sale_time IS NOT NULL
)
GROUP BY GROUPING SETS ((month, category), (month), (category), ()) HAVING COUNT(*) > 0
