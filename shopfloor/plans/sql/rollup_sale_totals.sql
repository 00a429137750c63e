-- Every receipt with its total set to the sum of its lines, 0.00 when it has none.
WITH totals AS (
  SELECT sale_id, SUM(quantity * sold_price) AS total FROM sale_items WHERE sale_id IS NOT NULL GROUP BY sale_id
)
SELECT r.sale_id, r.sale_time, CAST(COALESCE(t.total, 0) AS DECIMAL(18,2)) AS total_amount
FROM receipts r LEFT JOIN totals t ON r.sale_id = t.sale_id
