-- Egg units sold in the last seven days and the report date.
SELECT CAST(COALESCE(SUM(i.quantity), 0) AS BIGINT) AS units
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE contains(lower(p.name_en), 'eggs') AND r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
