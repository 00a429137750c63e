-- Name with the highest revenue growth from the prior 30 days to the last 30.
WITH per_name AS (
  SELECT p.name_en,
    COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS cur,
    COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 60 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS prev
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  GROUP BY p.name_en
), growth AS (
  SELECT name_en, CASE WHEN prev = 0 THEN NULL ELSE (cur - prev) * 100 / prev END AS g FROM per_name
)
SELECT name_en, CAST(ROUND(g, 1) AS DECIMAL(38,1)) AS growth_pct
FROM growth
ORDER BY g DESC NULLS LAST, name_en
LIMIT 1
