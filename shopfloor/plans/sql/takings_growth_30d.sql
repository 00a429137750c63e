-- Percent growth of receipt takings from the prior 30 days to the last 30.
WITH t AS (
  SELECT
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN r.total_amount END), 0) AS DECIMAL(38,2)) AS cur_takings,
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 60 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) THEN r.total_amount END), 0) AS DECIMAL(38,2)) AS prev_takings
  FROM receipts r
)
SELECT cur_takings, prev_takings,
  CASE WHEN prev_takings = 0 THEN NULL
       ELSE CAST(ROUND((cur_takings - prev_takings) * 100 / prev_takings, 1) AS DECIMAL(38,1)) END AS growth_pct,
  CASE WHEN prev_takings = 0 THEN 'N/A (No previous data)'
       ELSE CAST(CAST(ROUND((cur_takings - prev_takings) * 100 / prev_takings, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS label
FROM t
