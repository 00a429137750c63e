-- Receipts with lines as nested POS orders.
WITH lines AS (
  SELECT i.sale_id,
    LIST({'line_id': i.item_id, 'product_id': i.product_id, 'qty': i.quantity,
          'price_unit': CAST(i.sold_price AS DECIMAL(18,2)),
          'price_subtotal': CAST(i.sold_price * i.quantity AS DECIMAL(18,2)),
          'price_subtotal_incl': CAST(i.sold_price * i.quantity AS DECIMAL(18,2))}
         ORDER BY i.item_id, i.quantity, i.sold_price, i.product_id) AS lines,
    CAST(SUM(i.sold_price * i.quantity) AS DECIMAL(18,2)) AS amount_total
  FROM sale_items i
  WHERE i.sale_id IS NOT NULL
  GROUP BY i.sale_id
)
SELECT r.sale_id AS order_id, strftime(r.sale_time, '%Y-%m-%d %H:%M:%S') AS date_order, l.lines,
  l.amount_total, CAST(0 AS DECIMAL(18,2)) AS amount_tax, l.amount_total AS amount_paid,
  CAST(0 AS DECIMAL(18,2)) AS amount_return, 'paid' AS state
FROM lines l JOIN receipts r ON l.sale_id = r.sale_id
