-- Mean weekend butter units per Monday-based week over the last eight weeks.
WITH per_week AS (
  SELECT date_trunc('week', CAST(r.sale_time AS DATE)) AS w, SUM(i.quantity) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'butter') AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 56 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
    AND isodow(CAST(r.sale_time AS DATE)) IN (6, 7)
  GROUP BY 1
)
SELECT CAST(ROUND(CAST(SUM(units) AS DECIMAL(38,10)) / COUNT(*), 0) AS BIGINT) AS weekend_units
FROM per_week
