-- The default catalog of custom questions.
SELECT CAST(1 AS INTEGER) AS position, 'When was my last sale?' AS question,
  'On ' || COALESCE((SELECT CAST(CAST(MAX(sale_time) AS DATE) AS VARCHAR) FROM receipts), 'None') || '.' AS answer
UNION ALL SELECT 2, 'Which product is dearest?', 'It is ' || COALESCE(
  (SELECT name_en FROM products WHERE current_price IS NOT NULL ORDER BY current_price DESC, product_id LIMIT 1), 'None') || '.'
UNION ALL SELECT 3, 'What was my largest line worth?', 'It was ₹ ' || format('{:,.2f}', COALESCE(
  (SELECT CAST(MAX(quantity * sold_price) AS DOUBLE) FROM sale_items), 0)) || '.'
