-- Every product with its last-30-days units, days of cover and restock alert.
WITH pace AS (
  SELECT i.product_id, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP)
    AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY i.product_id
), joined AS (
  SELECT p.product_id, p.name_en, p.current_stock, COALESCE(pace.units, 0) AS units_30d
  FROM products p LEFT JOIN pace ON p.product_id = pace.product_id
)
SELECT product_id, name_en, current_stock, units_30d,
  CASE WHEN units_30d <> 0 THEN CAST(ROUND(CAST(current_stock AS DECIMAL(38,10)) * 30 / units_30d, 1) AS DECIMAL(38,1)) END AS cover_days,
  CASE WHEN units_30d = 0 THEN 'No (No recent sales)'
       WHEN units_30d > 0 AND current_stock * 30 < 3 * units_30d THEN 'Yes (Critical)'
       WHEN units_30d < 0 AND current_stock * 30 > 3 * units_30d THEN 'Yes (Critical)'
       ELSE 'No' END AS alert
FROM joined
