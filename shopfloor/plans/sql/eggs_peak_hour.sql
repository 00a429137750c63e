-- Hour of day with the most egg units, all history.
SELECT CAST(h AS INTEGER) AS peak_hour,
  lpad(CAST(CASE WHEN h % 12 = 0 THEN 12 ELSE h % 12 END AS VARCHAR), 2, '0') || CASE WHEN h < 12 THEN ' AM' ELSE ' PM' END AS label,
  units
FROM (
  SELECT hour(r.sale_time) AS h, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'eggs') AND r.sale_time IS NOT NULL
  GROUP BY 1
)
ORDER BY units DESC, h
LIMIT 1
