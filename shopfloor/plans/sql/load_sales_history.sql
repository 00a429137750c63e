-- Receipts with totals rolled up from the loaded lines (each item_id once, foreign keys checked).
WITH items AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id) AS copy FROM sale_items
  ) WHERE copy = 1
), loaded AS (
  SELECT i.* FROM items i
  WHERE (i.sale_id IS NULL OR i.sale_id IN (SELECT sale_id FROM receipts WHERE sale_id IS NOT NULL))
    AND (i.product_id IS NULL OR i.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
), totals AS (
  SELECT sale_id, SUM(quantity * sold_price) AS total FROM loaded WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT r.sale_id, r.sale_time, CAST(COALESCE(t.total, 0) AS DECIMAL(18,2)) AS total_amount
FROM receipts r LEFT JOIN totals t ON r.sale_id = t.sale_id
