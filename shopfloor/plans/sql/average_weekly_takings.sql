-- Mean takings per Monday-based week with receipts.
WITH per_group AS (
  SELECT date_trunc('week', CAST(sale_time AS DATE)) AS grp, SUM(total_amount) AS takings
  FROM receipts
  GROUP BY 1
)
SELECT CAST(ROUND(SUM(takings) / COUNT(takings), 2) AS DECIMAL(38,2)) AS avg_takings
FROM per_group
