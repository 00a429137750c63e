-- Sale lines left after deleting receipts sold before the cutoff.
SELECT i.item_id, i.sale_id, i.product_id, i.quantity, i.sold_price
FROM sale_items i
WHERE i.sale_id IS NULL
   OR i.sale_id NOT IN (SELECT sale_id FROM receipts
                        WHERE sale_time < TIMESTAMP '2024-10-01 00:00:00' AND sale_id IS NOT NULL)
