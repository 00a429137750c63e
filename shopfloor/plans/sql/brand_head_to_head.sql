-- Last-week revenue of one brand against another brand's milk.
WITH t AS (
  SELECT
    COALESCE(SUM(CASE WHEN contains(lower(p.name_en), 'pomdale') THEN i.quantity * i.sold_price END), 0) AS a,
    COALESCE(SUM(CASE WHEN contains(lower(p.name_en), 'tavro') AND contains(lower(p.name_en), 'milk')
                      THEN i.quantity * i.sold_price END), 0) AS b
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP)
)
SELECT CAST(ROUND(a, 0) AS DECIMAL(38,0)) AS a_revenue, CAST(ROUND(b, 0) AS DECIMAL(38,0)) AS b_revenue,
       a > b AS a_higher
FROM t
