-- Name with the most units on the day before the report date.
SELECT p.name_en, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 1 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 0 DAY AS TIMESTAMP)
GROUP BY p.name_en
ORDER BY units DESC, p.name_en
LIMIT 1
