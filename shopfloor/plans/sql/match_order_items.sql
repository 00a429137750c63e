-- Each requested item with the most similar catalog name, found by comparing all names.
WITH docs AS (
  SELECT request_id, placed_at, customer_name, to_email, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              AND json_type(payload, '$.items') = 'ARRAY'
         THEN CAST(json_extract(payload, '$.items') AS JSON[]) END AS items
  FROM order_requests
), elements AS (
  SELECT request_id, UNNEST(items) AS e, UNNEST(generate_series(1, len(items))) AS item_index
  FROM docs WHERE len(items) > 0
), parsed AS (
  SELECT request_id, CAST(item_index AS INTEGER) AS item_index,
    COALESCE(CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END,
             'Item ' || CAST(item_index AS VARCHAR)) AS name,
    COALESCE(CASE WHEN json_type(e, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  THEN TRY_CAST(json_extract_string(e, '$.unit_price') AS DECIMAL(10,2)) END,
             CAST(100 AS DECIMAL(10,2))) AS unit_price,
    COALESCE(CASE
      WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(e, '$.quantity') AS INTEGER)
      WHEN json_type(e, '$.quantity') = 'DOUBLE'
           AND CAST(json_extract_string(e, '$.quantity') AS DOUBLE)
               = floor(CAST(json_extract_string(e, '$.quantity') AS DOUBLE))
        THEN TRY_CAST(CAST(json_extract_string(e, '$.quantity') AS DOUBLE) AS INTEGER)
      WHEN json_type(e, '$.quantity') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(e, '$.quantity'), '\s*[+-]?[0-9]+\s*')
        THEN TRY_CAST(trim(json_extract_string(e, '$.quantity')) AS INTEGER)
    END, 1) AS quantity
  FROM elements
), names AS (
  SELECT DISTINCT 0 AS side, name, NULL AS product_id FROM parsed
  UNION ALL SELECT 1, name_en, product_id FROM products
), words AS (
  SELECT DISTINCT side, name, product_id, '  ' || UNNEST(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+')) || ' ' AS word FROM names
), grams AS (
  SELECT side, name, product_id, list(DISTINCT substring(word, i, 3)) AS grams
  FROM words, LATERAL (SELECT UNNEST(generate_series(1, length(word) - 2)) AS i) GROUP BY ALL
), pairs AS (
  SELECT a.name, b.product_id, len(list_intersect(a.grams, b.grams)) AS shared, len(a.grams) + len(b.grams) AS total
  FROM grams a, grams b WHERE a.side = 0 AND b.side = 1
), best AS (
  SELECT name, product_id, shared / (total - shared) AS similarity FROM pairs
  WHERE 10 * shared >= 3 * (total - shared)
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY shared / (total - shared) DESC, product_id) = 1
)
SELECT request_id, item_index, name, product_id, similarity FROM parsed LEFT JOIN best USING (name)
