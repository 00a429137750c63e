-- Every sale line with the time and month of its receipt.
SELECT i.item_id, i.sale_id, i.product_id, i.quantity, i.sold_price, r.sale_time, CAST(DATE_TRUNC('month', r.sale_time) AS DATE) AS sale_month
FROM sale_items i LEFT JOIN receipts r ON i.sale_id = r.sale_id
