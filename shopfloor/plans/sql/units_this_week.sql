-- Units sold from the Monday of the report week to the report date.
SELECT CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
WHERE r.sale_time >= CAST(date_trunc('week', DATE '2025-11-26') AS TIMESTAMP)
  AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
