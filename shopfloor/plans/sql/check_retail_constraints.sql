-- Violations per table and rule, zero counts included.
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'products' AS table_name, 'pk_null' AS rule, (SELECT COUNT(*) FROM products WHERE product_id IS NULL) AS violations
  UNION ALL SELECT 'products', 'pk_duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM products WHERE product_id IS NOT NULL GROUP BY product_id) WHERE n > 1)
  UNION ALL SELECT 'products', 'name_en_null', (SELECT COUNT(*) FROM products WHERE name_en IS NULL)
  UNION ALL SELECT 'products', 'name_en_too_long', (SELECT COUNT(*) FROM products WHERE length(name_en) > 100)
  UNION ALL SELECT 'products', 'name_local_too_long', (SELECT COUNT(*) FROM products WHERE length(name_local) > 100)
  UNION ALL SELECT 'products', 'category_too_long', (SELECT COUNT(*) FROM products WHERE length(category) > 50)
  UNION ALL SELECT 'products', 'unit_too_long', (SELECT COUNT(*) FROM products WHERE length(unit) > 20)
  UNION ALL SELECT 'receipts', 'pk_null', (SELECT COUNT(*) FROM receipts WHERE sale_id IS NULL)
  UNION ALL SELECT 'receipts', 'pk_duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM receipts WHERE sale_id IS NOT NULL GROUP BY sale_id) WHERE n > 1)
  UNION ALL SELECT 'receipts', 'total_out_of_range', (SELECT COUNT(*) FROM receipts WHERE abs(total_amount) >= 100000000)
  UNION ALL SELECT 'sale_items', 'pk_null', (SELECT COUNT(*) FROM sale_items WHERE item_id IS NULL)
  UNION ALL SELECT 'sale_items', 'pk_duplicate', (SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM sale_items WHERE item_id IS NOT NULL GROUP BY item_id) WHERE n > 1)
  UNION ALL SELECT 'sale_items', 'quantity_null', (SELECT COUNT(*) FROM sale_items WHERE quantity IS NULL)
  UNION ALL SELECT 'sale_items', 'sold_price_null', (SELECT COUNT(*) FROM sale_items WHERE sold_price IS NULL)
  UNION ALL SELECT 'sale_items', 'sale_fk_missing', (SELECT COUNT(*) FROM sale_items i WHERE i.sale_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.sale_id = i.sale_id))
  UNION ALL SELECT 'sale_items', 'product_fk_missing', (SELECT COUNT(*) FROM sale_items i WHERE i.product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
)
