-- POS products after creating those the feed names but the POS lacks.
WITH first_cat AS (
  SELECT cat AS name, MIN(position) AS position FROM catalog_feed WHERE cat IS NOT NULL GROUP BY cat
), new_cats AS (
  SELECT (SELECT COALESCE(MAX(id), 0) FROM pos_categories) + ROW_NUMBER() OVER (ORDER BY position) AS id, name
  FROM first_cat WHERE name NOT IN (SELECT name FROM pos_categories)
), cats AS (
  SELECT id, name FROM pos_categories UNION ALL SELECT id, name FROM new_cats
), cat_ids AS (
  SELECT name, MIN(id) AS id FROM cats GROUP BY name
), first_row AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY position) AS k FROM catalog_feed
  ) WHERE k = 1
), new_products AS (
  SELECT (SELECT COALESCE(MAX(id), 0) FROM pos_products) + ROW_NUMBER() OVER (ORDER BY f.position) AS id,
    f.name, f.local AS default_code, c.id AS pos_categ_id, f.price AS list_price, true AS available_in_pos
  FROM first_row f LEFT JOIN cat_ids c ON f.cat = c.name
  WHERE f.name NOT IN (SELECT name FROM pos_products)
)
SELECT id, name, default_code, pos_categ_id, list_price, available_in_pos FROM pos_products
UNION ALL
SELECT id, name, default_code, pos_categ_id, list_price, available_in_pos FROM new_products
