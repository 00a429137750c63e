-- Bread units this month to date against the whole previous month.
WITH t AS (
  SELECT
    COALESCE(CAST(SUM(CASE WHEN r.sale_time >= CAST(date_trunc('month', DATE '2025-11-26') AS TIMESTAMP)
                  AND r.sale_time < CAST(DATE '2025-11-26' + INTERVAL 1 DAY AS TIMESTAMP) THEN i.quantity END) AS BIGINT), 0) AS cur_units,
    COALESCE(CAST(SUM(CASE WHEN r.sale_time >= CAST(date_trunc('month', DATE '2025-11-26') - INTERVAL 1 MONTH AS TIMESTAMP)
                  AND r.sale_time < CAST(date_trunc('month', DATE '2025-11-26') AS TIMESTAMP) THEN i.quantity END) AS BIGINT), 0) AS prev_units
  FROM sale_items i
  JOIN receipts r ON i.sale_id = r.sale_id
  JOIN products p ON i.product_id = p.product_id
  WHERE contains(lower(p.name_en), 'bread')
)
SELECT cur_units, prev_units, COALESCE(cur_units > prev_units, false) AS increased FROM t
