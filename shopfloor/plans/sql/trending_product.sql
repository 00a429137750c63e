-- Name with the largest rise in units from last week to this week; a missing week ranks first.
WITH per_name AS (
  SELECT p.name_en,
    SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity END) AS cur,
    SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 14 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) THEN i.quantity END) AS prev
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 14 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
  GROUP BY p.name_en
)
SELECT name_en, CAST(cur - prev AS BIGINT) AS gain
FROM per_name
ORDER BY gain DESC NULLS FIRST, name_en
LIMIT 1
