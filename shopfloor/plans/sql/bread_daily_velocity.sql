-- Bread units per day over the last 30 days.
SELECT CAST(ROUND(CAST(SUM(i.quantity) AS DECIMAL(38,10)) / 30, 1) AS DECIMAL(38,1)) AS velocity
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE contains(lower(p.name_en), 'bread') AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 30 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
