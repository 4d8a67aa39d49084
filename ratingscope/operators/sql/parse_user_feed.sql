WITH feed_users AS (
  SELECT line_id, timezone('UTC', received_at) AS received_at,
         CASE WHEN json_type(line, '$.user_id') = 'VARCHAR' THEN json_extract_string(line, '$.user_id') END AS user_id, CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN json_type(line, '$.votes') = 'OBJECT' THEN
           struct_pack(funny := CASE WHEN isfinite(CASE WHEN json_type(line, '$.votes.funny') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.funny') AS DOUBLE) WHEN json_type(line, '$.votes.funny') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.funny'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.funny') AS DOUBLE) END) AND trunc(CASE WHEN json_type(line, '$.votes.funny') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.funny') AS DOUBLE) WHEN json_type(line, '$.votes.funny') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.funny'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.funny') AS DOUBLE) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CASE WHEN json_type(line, '$.votes.funny') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.funny') AS DOUBLE) WHEN json_type(line, '$.votes.funny') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.funny'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.funny') AS DOUBLE) END) AS INTEGER) END, useful := CASE WHEN isfinite(CASE WHEN json_type(line, '$.votes.useful') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.useful') AS DOUBLE) WHEN json_type(line, '$.votes.useful') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.useful'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.useful') AS DOUBLE) END) AND trunc(CASE WHEN json_type(line, '$.votes.useful') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.useful') AS DOUBLE) WHEN json_type(line, '$.votes.useful') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.useful'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.useful') AS DOUBLE) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CASE WHEN json_type(line, '$.votes.useful') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.useful') AS DOUBLE) WHEN json_type(line, '$.votes.useful') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.useful'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.useful') AS DOUBLE) END) AS INTEGER) END, cool := CASE WHEN isfinite(CASE WHEN json_type(line, '$.votes.cool') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.cool') AS DOUBLE) WHEN json_type(line, '$.votes.cool') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.cool'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.cool') AS DOUBLE) END) AND trunc(CASE WHEN json_type(line, '$.votes.cool') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.cool') AS DOUBLE) WHEN json_type(line, '$.votes.cool') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.cool'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.cool') AS DOUBLE) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CASE WHEN json_type(line, '$.votes.cool') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.votes.cool') AS DOUBLE) WHEN json_type(line, '$.votes.cool') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.votes.cool'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.votes.cool') AS DOUBLE) END) AS INTEGER) END)
         END AS votes,
         CASE WHEN isfinite(CASE WHEN json_type(line, '$.review_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.review_count') AS DOUBLE) WHEN json_type(line, '$.review_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.review_count'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.review_count') AS DOUBLE) END) AND trunc(CASE WHEN json_type(line, '$.review_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.review_count') AS DOUBLE) WHEN json_type(line, '$.review_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.review_count'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.review_count') AS DOUBLE) END) BETWEEN -2147483648 AND 2147483647 THEN CAST(trunc(CASE WHEN json_type(line, '$.review_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.review_count') AS DOUBLE) WHEN json_type(line, '$.review_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.review_count'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.review_count') AS DOUBLE) END) AS INTEGER) END AS review_count, CASE WHEN isfinite(CASE WHEN json_type(line, '$.average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.average_stars') AS DOUBLE) WHEN json_type(line, '$.average_stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.average_stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.average_stars') AS DOUBLE) END) THEN CASE WHEN json_type(line, '$.average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.average_stars') AS DOUBLE) WHEN json_type(line, '$.average_stars') = 'VARCHAR' AND regexp_full_match(json_extract_string(line, '$.average_stars'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(line, '$.average_stars') AS DOUBLE) END END AS average_stars
  FROM (SELECT line_id, received_at, CASE WHEN CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END THEN line END AS line
        FROM feed_lines WHERE feed = 'user')
  WHERE line IS NOT NULL
)
SELECT line_id, received_at, user_id, name, votes, review_count, average_stars FROM feed_users
