-- Percent of all-history revenue from eggs.
WITH t AS (
  SELECT SUM(CASE WHEN contains(lower(p.name_en), 'eggs') THEN i.quantity * i.sold_price ELSE 0 END) AS part,
         SUM(i.quantity * i.sold_price) AS whole
  FROM sale_items i
  JOIN products p ON i.product_id = p.product_id
), s AS (
  SELECT CASE WHEN whole <> 0 THEN CAST(ROUND(part * 100 / whole, 1) AS DECIMAL(38,1)) END AS share_pct FROM t
)
SELECT share_pct, COALESCE(CAST(share_pct AS VARCHAR), '') || '%' AS label FROM s
