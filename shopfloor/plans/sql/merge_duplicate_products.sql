-- Products with equal names and units as one, with their stock, lines and units.
WITH kept AS (
  SELECT MIN(product_id) AS product_id, LIST(product_id ORDER BY product_id) AS merged_ids, CAST(SUM(current_stock) AS BIGINT) AS current_stock
  FROM products GROUP BY LOWER(TRIM(name_en, ' ')), unit
), sold AS (
  SELECT k.product_id, COUNT(*) AS line_count, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM (SELECT product_id, UNNEST(merged_ids) AS old_id FROM kept) k JOIN sale_items i ON i.product_id = k.old_id GROUP BY k.product_id
)
SELECT k.product_id, p.name_en, k.merged_ids, k.current_stock, COALESCE(s.line_count, 0) AS line_count, COALESCE(s.units, 0) AS units
FROM kept k JOIN products p ON p.product_id = k.product_id LEFT JOIN sold s ON s.product_id = k.product_id
