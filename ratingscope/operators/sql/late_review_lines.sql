WITH feed_reviews AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_type(line, '$.review_id') = 'VARCHAR' THEN json_extract_string(line, '$.review_id') END AS review_id, CASE WHEN json_type(line, '$.business_id') = 'VARCHAR' THEN json_extract_string(line, '$.business_id') END AS business_id,
         CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id, CASE WHEN isfinite(CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END) THEN CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END END AS stars, CASE WHEN json_type(line, '$.date') = 'VARCHAR' THEN json_extract_string(line, '$.date') END AS date
  FROM (SELECT line_id, received_at, CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN line END AS line
        FROM feed_lines WHERE feed = 'review')
  WHERE line IS NOT NULL
), dated AS (
  SELECT line_id, review_id, date, received_at, CAST(try_strptime(substring(date, 1, 10), '%Y-%m-%d') AS DATE) AS day
  FROM feed_reviews WHERE regexp_full_match(substring(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
SELECT line_id, review_id, date, received_at, CAST(date_diff('day', day, CAST(received_at AS DATE)) AS INTEGER) AS days_late
FROM dated WHERE day IS NOT NULL AND date_diff('day', day, CAST(received_at AS DATE)) > 7
