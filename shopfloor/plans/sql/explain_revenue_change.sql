-- Change in revenue per product, split into volume and price. Money is counted in paise, so rounding is exact.
WITH lines AS (
  SELECT i.product_id, i.quantity, CAST(i.sold_price * 100 AS HUGEINT) * i.quantity AS paise,
    r.sale_time >= TIMESTAMP '2025-10-27' AS cur
  FROM sale_items i JOIN receipts r USING (sale_id) JOIN products p ON p.product_id = i.product_id
  WHERE r.sale_time >= TIMESTAMP '2025-09-27' AND r.sale_time < TIMESTAMP '2025-11-27'
), sums AS (
  SELECT product_id,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE NOT cur), 0) AS BIGINT) AS prev_units,
    CAST(COALESCE(SUM(quantity) FILTER (WHERE cur), 0) AS BIGINT) AS cur_units,
    COALESCE(SUM(paise) FILTER (WHERE NOT cur), 0) AS prev, COALESCE(SUM(paise) FILTER (WHERE cur), 0) AS cur
  FROM lines GROUP BY product_id
), effects AS (
  SELECT *, CASE WHEN cur_units > 0 AND prev_units > 0
      THEN sign((cur_units - prev_units) * prev) * ((2 * abs((cur_units - prev_units) * prev) + prev_units) // (2 * prev_units))
      ELSE cur - prev END AS volume
  FROM sums
)
SELECT product_id, prev_units, cur_units,
  CAST(prev AS DECIMAL(30,0)) * 0.01 AS prev_revenue, CAST(cur AS DECIMAL(30,0)) * 0.01 AS cur_revenue,
  CAST(volume AS DECIMAL(30,0)) * 0.01 AS volume_effect, CAST(cur - prev - volume AS DECIMAL(30,0)) * 0.01 AS price_effect
FROM effects
