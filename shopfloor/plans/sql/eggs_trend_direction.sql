-- Direction of egg revenue, this week against last.
WITH t AS (
  SELECT
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS DECIMAL(38,2)) AS cur_revenue,
    CAST(COALESCE(SUM(CASE WHEN r.sale_time >= CAST(DATE '2025-11-26' - INTERVAL 14 DAY AS TIMESTAMP) AND r.sale_time < CAST(DATE '2025-11-26' - INTERVAL 7 DAY AS TIMESTAMP) THEN i.quantity * i.sold_price END), 0) AS DECIMAL(38,2)) AS prev_revenue
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'eggs')
)
SELECT CASE WHEN cur_revenue > prev_revenue THEN 'trending up'
            WHEN cur_revenue < prev_revenue THEN 'trending down' ELSE 'stable' END AS direction
FROM t
