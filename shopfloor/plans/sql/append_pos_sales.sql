-- All receipts after the paid POS orders are booked, numbered on from the highest sale_id.
WITH paid AS (
  SELECT DISTINCT order_id, TRY_STRPTIME(date_order, '%Y-%m-%d %H:%M:%S') AS sale_time, lines FROM pos_orders
  WHERE state = 'paid' AND regexp_full_match(date_order, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), top AS (
  SELECT COALESCE(MAX(sale_id), 0) AS m FROM (SELECT sale_id FROM receipts UNION ALL SELECT sale_id FROM sale_items)
), numbered AS (
  SELECT order_id, sale_time, lines, m + ROW_NUMBER() OVER (ORDER BY order_id) AS sale_id
  FROM paid, top WHERE sale_time IS NOT NULL
), lines AS (
  SELECT sale_id, UNNEST(lines) AS l FROM numbered
), totals AS (
  SELECT sale_id, SUM(l.qty * l.price_unit) AS total FROM lines
  WHERE l.qty IS NOT NULL AND l.price_unit IS NOT NULL
    AND (l.product_id IS NULL OR l.product_id IN (SELECT product_id FROM products)) GROUP BY sale_id
)
SELECT sale_id, sale_time, CAST(total_amount AS DECIMAL(18,2)) AS total_amount FROM receipts
UNION ALL
SELECT n.sale_id, n.sale_time, CAST(COALESCE(t.total, 0) AS DECIMAL(18,2)) FROM numbered n LEFT JOIN totals t ON n.sale_id = t.sale_id
