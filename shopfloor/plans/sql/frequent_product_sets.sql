-- Sets of two or three products on at least 0.2 % of baskets (rounded up), counted by brute force.
WITH baskets AS (
  SELECT DISTINCT i.sale_id, i.product_id
  FROM sale_items i
  WHERE i.sale_id IS NOT NULL AND i.product_id IN (SELECT product_id FROM products)
), threshold AS (
  SELECT GREATEST(1, CAST(ceil(round(0.002 * COUNT(DISTINCT sale_id), 9)) AS BIGINT)) AS m FROM baskets
), pairs AS (
  SELECT [a.product_id, b.product_id] AS items, COUNT(*) AS receipts
  FROM baskets a JOIN baskets b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
  GROUP BY 1
), triples AS (
  SELECT [a.product_id, b.product_id, c.product_id] AS items, COUNT(*) AS receipts
  FROM baskets a
  JOIN baskets b ON a.sale_id = b.sale_id AND a.product_id < b.product_id
  JOIN baskets c ON c.sale_id = a.sale_id AND b.product_id < c.product_id
  GROUP BY 1
)
SELECT items, CAST(receipts AS BIGINT) AS receipts
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples), threshold
WHERE receipts >= m
