-- Revenue and percent of all-history revenue per product category; receipts are not consulted.
WITH per_category AS (
  SELECT p.category, SUM(i.quantity * i.sold_price) AS revenue
  FROM sale_items i
  JOIN products p ON i.product_id = p.product_id
  GROUP BY p.category
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  CASE WHEN SUM(revenue) OVER () <> 0
       THEN CAST(ROUND(revenue * 100 / SUM(revenue) OVER (), 1) AS DECIMAL(38,1)) END AS share_pct
FROM per_category
