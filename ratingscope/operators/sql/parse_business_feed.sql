WITH feed_business AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_type(line, '$.business_id') = 'VARCHAR' THEN json_extract_string(line, '$.business_id') END AS business_id, CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name, CASE WHEN json_type(line, '$.state') = 'VARCHAR' THEN json_extract_string(line, '$.state') END AS state,
         CASE WHEN isfinite(CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END) THEN CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END END AS stars,
         CASE WHEN json_type(line, '$.categories') = 'ARRAY' THEN
           list_transform(json_extract(line, '$.categories[*]'),
                          lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END)
         END AS categories
  FROM (SELECT line_id, received_at, CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN line END AS line
        FROM feed_lines WHERE feed = 'business')
  WHERE line IS NOT NULL
)
SELECT line_id, received_at, business_id, name, state, stars, categories FROM feed_business
