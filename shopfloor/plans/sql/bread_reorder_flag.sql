-- Per bread product sold in the last 30 days: is stock below 1.5 days of sales?
WITH pace AS (
  SELECT p.product_id, p.name_en, p.current_stock, CAST(SUM(i.quantity) AS BIGINT) AS units_30d,
         COUNT(*) AS line_count
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'bread') AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.product_id, p.name_en, p.current_stock
)
SELECT product_id, units_30d, current_stock,
  COALESCE(CAST(current_stock AS BIGINT) * 60 < units_30d * 3, false) AS reorder
FROM pace
ORDER BY product_id
