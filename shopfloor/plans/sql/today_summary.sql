-- Units per product name sold on the report date, as one line.
WITH per_name AS (
  SELECT p.name_en, SUM(i.quantity) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 0 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.name_en
)
SELECT COALESCE(string_agg(name_en || ': ' || CAST(units AS VARCHAR) || ' units', ', ' ORDER BY name_en),
                'No sales today') AS summary
FROM per_name
