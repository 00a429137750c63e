-- Products sold in the last 30 days whose stock covers fewer than three days, most urgent first.
WITH pace AS (
  SELECT p.product_id, p.name_en, p.current_stock, CAST(SUM(i.quantity) AS BIGINT) AS units_30d
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP)
    AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.product_id, p.name_en, p.current_stock
), below AS (
  SELECT *, CAST(current_stock AS DECIMAL(38,10)) * 30 / units_30d AS cover
  FROM pace
  WHERE (units_30d > 0 AND current_stock * 30 < 3 * units_30d)
     OR (units_30d < 0 AND current_stock * 30 > 3 * units_30d)
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY cover, product_id) AS INTEGER) AS rank,
  product_id, name_en, current_stock, units_30d, CAST(ROUND(cover, 1) AS DECIMAL(38,1)) AS cover_days
FROM below
