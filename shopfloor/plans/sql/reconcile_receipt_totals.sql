-- Receipts whose stored total is NULL or differs from their lines (each item_id once).
WITH items AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id) AS copy FROM sale_items) WHERE copy = 1
), totals AS (
  SELECT sale_id, SUM(quantity * sold_price) AS total FROM items WHERE sale_id IS NOT NULL GROUP BY sale_id
), joined AS (
  SELECT r.sale_id, r.total_amount, CAST(COALESCE(t.total, 0) AS DECIMAL(38,2)) AS line_total
  FROM receipts r LEFT JOIN totals t ON r.sale_id = t.sale_id
)
SELECT sale_id, total_amount, line_total, CAST(total_amount - line_total AS DECIMAL(38,2)) AS difference
FROM joined
WHERE total_amount IS NULL OR total_amount <> line_total
