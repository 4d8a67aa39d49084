WITH d AS (
  SELECT user_id,
         min(average_stars) FILTER (WHERE NOT isnan(average_stars)) AS declared_min,
         max(average_stars) FILTER (WHERE NOT isnan(average_stars)) AS declared_max,
         max(review_count) AS declared_count
  FROM users GROUP BY user_id
), a AS (
  SELECT user_id, avg(stars) AS actual_avg, count(*) AS actual_reviews
  FROM (SELECT DISTINCT review_id, user_id, stars FROM review)
  WHERE user_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  GROUP BY user_id
)
SELECT user_id, declared_min, declared_max, declared_count, actual_avg, actual_reviews
FROM d JOIN a USING (user_id)
