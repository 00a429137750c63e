-- Pooled days of cover of packaged milk, line-weighted and per product.
WITH pace AS (
  SELECT p.product_id, p.name_en, p.current_stock, CAST(SUM(i.quantity) AS BIGINT) AS units_30d,
         COUNT(*) AS line_count
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE (contains(lower(p.name_en), 'milk') OR contains(lower(p.name_en), 'doodh') OR p.category = 'Dairy') AND p.unit = 'packet' AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.product_id, p.name_en, p.current_stock
)
, t AS (
  SELECT SUM(units_30d) AS units, SUM(CAST(current_stock AS BIGINT) * line_count) AS weighted,
         SUM(current_stock) AS stock
  FROM pace
)
SELECT
  CASE WHEN units <> 0 THEN CAST(ROUND(CAST(weighted AS DECIMAL(38,10)) * 30 / units, 1) AS DECIMAL(38,1)) END AS cover_days_line_weighted,
  CASE WHEN units <> 0 THEN CAST(ROUND(CAST(stock AS DECIMAL(38,10)) * 30 / units, 1) AS DECIMAL(38,1)) END AS cover_days
FROM t
