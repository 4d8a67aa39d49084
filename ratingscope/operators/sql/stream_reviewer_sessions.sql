WITH feed_reviews AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_type(line, '$.review_id') = 'VARCHAR' THEN json_extract_string(line, '$.review_id') END AS review_id, CASE WHEN json_type(line, '$.business_id') = 'VARCHAR' THEN json_extract_string(line, '$.business_id') END AS business_id,
         CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id, CASE WHEN isfinite(CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END) THEN CASE WHEN json_type(line, '$.stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.stars') AS DOUBLE) WHEN json_type(line, '$.stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.stars') AS DOUBLE) END END AS stars, CASE WHEN json_type(line, '$.date') = 'VARCHAR' THEN json_extract_string(line, '$.date') END AS date
  FROM (SELECT line_id, received_at, CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN line END AS line
        FROM feed_lines WHERE feed = 'review')
  WHERE line IS NOT NULL
), marked AS (
  SELECT user_id, received_at, line_id,
         CASE WHEN lag(received_at) OVER w IS NULL OR received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS starts
  FROM feed_reviews WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY received_at, line_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY received_at, line_id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS lines
FROM numbered GROUP BY user_id, session
