-- Receipts ingested from the POS feed: paid orders with a valid time, each order once.
WITH counted AS (
  SELECT DISTINCT ON (order_id) *,
    TRY_STRPTIME(date_order, '%Y-%m-%d %H:%M:%S') AS sale_time
  FROM pos_orders
  WHERE state = 'paid' AND regexp_full_match(date_order, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND TRY_STRPTIME(date_order, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT order_id AS sale_id, sale_time, CAST(amount_total AS DECIMAL(18,2)) AS total_amount FROM counted
