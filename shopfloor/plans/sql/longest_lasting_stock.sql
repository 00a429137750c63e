-- Product sold in the last 30 days whose stock lasts longest; undefined cover first.
WITH pace AS (
  SELECT p.product_id, p.name_en, p.current_stock, CAST(SUM(i.quantity) AS BIGINT) AS units_30d,
         COUNT(*) AS line_count
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE true AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.product_id, p.name_en, p.current_stock
)
, c AS (
  SELECT product_id, name_en,
    CASE WHEN units_30d <> 0 THEN CAST(current_stock AS DECIMAL(38,10)) * 30 / units_30d END AS cover
  FROM pace
)
SELECT product_id, name_en, CAST(ROUND(cover, 1) AS DECIMAL(38,1)) AS cover_days
FROM c
ORDER BY cover DESC NULLS FIRST, product_id
LIMIT 1
