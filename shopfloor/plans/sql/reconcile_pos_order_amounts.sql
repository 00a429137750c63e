-- POS orders whose header amounts disagree with their lines.
WITH orders AS (
  SELECT DISTINCT ON (order_id) * FROM pos_orders
), checked AS (
  SELECT order_id, amount_total, amount_paid,
    CAST(COALESCE(list_sum([COALESCE(l.price_subtotal, 0) FOR l IN lines]), 0) AS DECIMAL(38,2)) AS line_total,
    COALESCE(list_bool_and([l.price_subtotal IS NOT DISTINCT FROM l.price_unit * l.qty FOR l IN lines]), true)
      AS lines_consistent
  FROM orders
)
SELECT order_id, amount_total, line_total, lines_consistent
FROM checked
WHERE amount_total IS DISTINCT FROM line_total OR amount_paid IS DISTINCT FROM amount_total OR NOT lines_consistent
