-- Hour of day with the highest receipt takings over all history.
WITH per_hour AS (
  SELECT hour(sale_time) AS h, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS takings
  FROM receipts
  WHERE sale_time IS NOT NULL
  GROUP BY 1
)
SELECT CAST(h AS INTEGER) AS peak_hour,
  lpad(CAST(CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END AS VARCHAR), 2, '0') || CASE WHEN h < 12 THEN ' AM' ELSE ' PM' END
  || ' - ' ||
  lpad(CAST(CASE WHEN (h + 1) % 12 = 0 THEN 12 ELSE (h + 1) % 12 END AS VARCHAR), 2, '0') || CASE WHEN (h + 1) % 24 < 12 THEN ' AM' ELSE ' PM' END AS label,
  takings
FROM per_hour
ORDER BY takings DESC NULLS LAST, h
LIMIT 1
