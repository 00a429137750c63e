-- Date of the report month with the highest takings.
WITH per_day AS (
  SELECT CAST(sale_time AS DATE) AS sale_date, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS takings
  FROM receipts
  WHERE sale_time >= CAST(date_trunc('month', DATE '2025-11-26') AS TIMESTAMP)
    AND sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY 1
)
SELECT sale_date, takings, strftime(sale_date, '%Y-%m-%d') AS label
FROM per_day
ORDER BY takings DESC NULLS LAST, sale_date
LIMIT 1
