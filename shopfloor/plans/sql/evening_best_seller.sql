-- Name with the most units sold from 17:00 on, all history.
SELECT p.name_en, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM sale_items i
JOIN receipts r ON i.sale_id = r.sale_id
JOIN products p ON i.product_id = p.product_id
WHERE hour(r.sale_time) >= 17
GROUP BY p.name_en
ORDER BY units DESC, p.name_en
LIMIT 1
