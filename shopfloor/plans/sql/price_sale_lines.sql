-- Lines priced at their product's current price; unknown or unpriced products drop out.
SELECT i.item_id, i.sale_id, i.product_id, i.quantity, p.current_price AS sold_price
FROM sale_items i
JOIN products p ON i.product_id = p.product_id
WHERE p.current_price IS NOT NULL
