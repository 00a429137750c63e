-- Numbered invoice lines with names cut to 30 characters.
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
), lists AS (
  SELECT request_id, LIST({'name': name, 'unit_price': unit_price, 'quantity': quantity} ORDER BY item_index) AS items
  FROM parsed GROUP BY request_id
), stamped AS (
  SELECT d.request_id, d.placed_at, 'ORD-' || strftime(d.placed_at, '%Y%m%d%H%M%S') AS order_label,
    COALESCE(d.customer_name, 'John Doe') AS customer_name,
    COALESCE(d.to_email, 'john.doe@example.com') AS to_email,
    COALESCE(l.items, [{'name': 'Sarvik Whole Wheat Bread', 'unit_price': CAST(50 AS DECIMAL(10,2)),
                        'quantity': CAST(30 AS INTEGER)}]) AS items,
    l.items IS NULL AS used_fallback
  FROM docs d LEFT JOIN lists l ON d.request_id = l.request_id
), lines AS (
  SELECT request_id, UNNEST(items) AS it, UNNEST(generate_series(1, len(items))) AS line_no FROM stamped
)
SELECT request_id, CAST(line_no AS INTEGER) AS line_no, substring(it.name, 1, 30) AS description,
  it.quantity AS quantity, it.unit_price AS unit_price,
  CAST(it.unit_price * it.quantity AS DECIMAL(18,2)) AS amount
FROM lines
