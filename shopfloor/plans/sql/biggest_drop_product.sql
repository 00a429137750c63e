-- Name whose revenue fell most from the prior week to the last week.
WITH per_name AS (
  SELECT p.name_en,
    COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 14 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0)
    - COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS d
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  GROUP BY p.name_en
)
SELECT name_en, CAST(ROUND(d, 0) AS DECIMAL(38,0)) AS drop_amount
FROM per_name
ORDER BY d DESC, name_en
LIMIT 1
