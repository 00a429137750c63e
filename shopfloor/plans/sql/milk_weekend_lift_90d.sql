-- Milk units per selling day, weekends against weekdays, last 90 days.
WITH per_day AS (
  SELECT CAST(r.sale_time AS DATE) AS d, SUM(i.quantity) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'milk') AND r.sale_time IS NOT NULL
    AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 90 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY 1
), sides AS (
  SELECT
    SUM(CASE WHEN isodow(d) IN (6, 7) THEN units END) AS a_units, COUNT(CASE WHEN isodow(d) IN (6, 7) THEN 1 END) AS a_dates,
    SUM(CASE WHEN NOT (isodow(d) IN (6, 7)) THEN units END) AS b_units, COUNT(CASE WHEN NOT (isodow(d) IN (6, 7)) THEN 1 END) AS b_dates
  FROM per_day
)
SELECT
  CASE WHEN a_dates > 0 THEN CAST(a_units AS DOUBLE) / a_dates END AS weekend_avg,
  CASE WHEN b_dates > 0 THEN CAST(b_units AS DOUBLE) / b_dates END AS weekday_avg,
  COALESCE(a_dates > 0 AND b_dates > 0 AND a_units * b_dates > b_units * a_dates, false) AS weekend_higher
FROM sides
