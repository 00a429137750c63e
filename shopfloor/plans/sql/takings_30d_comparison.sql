-- Receipt takings, last 30 days against the 30 before.
WITH t AS (
  SELECT
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN r.total_amount END), 0) AS DECIMAL(38,2)) AS cur_takings,
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 60 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) THEN r.total_amount END), 0) AS DECIMAL(38,2)) AS prev_takings
  FROM receipts r
)
SELECT CAST(ROUND(cur_takings, 0) AS DECIMAL(38,0)) AS cur_takings,
       CAST(ROUND(prev_takings, 0) AS DECIMAL(38,0)) AS prev_takings,
       cur_takings > prev_takings AS higher
FROM t
