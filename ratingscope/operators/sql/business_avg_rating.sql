SELECT business_id, avg(stars) AS avg_stars, count(*) AS reviews
FROM review
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  AND user_id IN (
    SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1
      AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
GROUP BY business_id
