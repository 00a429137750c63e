-- The five names with the most units over all history.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, name_en) AS INTEGER) AS rank, name_en, units
FROM (
  SELECT p.name_en, CAST(SUM(i.quantity) AS BIGINT) AS units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  GROUP BY p.name_en
)
ORDER BY rank
LIMIT 5
