-- Percent of all-history revenue inside and outside the dairy category.
WITH t AS (
  SELECT
    SUM(CASE WHEN p.category = 'Dairy' THEN i.quantity * i.sold_price ELSE 0 END) AS inside,
    SUM(CASE WHEN p.category IS NOT NULL AND p.category <> 'Dairy' THEN i.quantity * i.sold_price ELSE 0 END) AS outside,
    SUM(i.quantity * i.sold_price) AS whole
  FROM sale_items i
  JOIN products p ON i.product_id = p.product_id
)
SELECT
  CASE WHEN whole <> 0 THEN CAST(ROUND(inside * 100 / whole, 1) AS DECIMAL(38,1)) END AS in_pct,
  CASE WHEN whole <> 0 THEN CAST(ROUND(outside * 100 / whole, 1) AS DECIMAL(38,1)) END AS out_pct
FROM t
