SELECT DISTINCT user_id
FROM users
WHERE votes.useful > 0 AND review_count > 1
  AND NOT isnan(CAST(average_stars AS FLOAT))
  AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5
