-- Weekly milk units at the last 90 days' pace.
SELECT CAST(ROUND(CAST(SUM(i.quantity) AS DECIMAL(38,10)) * 7 / 90, 0) AS BIGINT) AS weekly_units
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE contains(lower(p.name_en), 'milk') AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 90 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
