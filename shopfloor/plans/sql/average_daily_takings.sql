-- Mean takings per date with receipts (NULL times form one group).
WITH per_group AS (
  SELECT CAST(sale_time AS DATE) AS grp, SUM(total_amount) AS takings
  FROM receipts
  GROUP BY 1
)
SELECT CAST(ROUND(SUM(takings) / COUNT(takings), 2) AS DECIMAL(38,2)) AS avg_takings
FROM per_group
