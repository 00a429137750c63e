-- Butter revenue on the report date and the day before.
SELECT
  CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 0 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS DECIMAL(38,2)) AS today_revenue,
  CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 1 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 0 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS DECIMAL(38,2)) AS yesterday_revenue
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE contains(lower(p.name_en), 'butter')
