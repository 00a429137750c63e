-- Name with the fewest units over all history; receipts are not consulted.
SELECT p.name_en, CAST(SUM(i.quantity) AS BIGINT) AS units
FROM sale_items i
JOIN products p ON i.product_id = p.product_id
GROUP BY p.name_en
ORDER BY units, p.name_en
LIMIT 1
