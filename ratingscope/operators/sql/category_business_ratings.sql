WITH listed AS (
  SELECT * FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
), names AS (
  SELECT business_id, max(name) AS name FROM listed GROUP BY business_id
), avgs AS (
  SELECT business_id, avg(stars) AS avg_stars
  FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (
      SELECT user_id FROM users
      WHERE votes.useful > 0 AND review_count > 1
        AND NOT isnan(CAST(average_stars AS FLOAT))
        AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
  GROUP BY business_id
)
SELECT r.category, r.business_id, n.name, a.avg_stars
FROM (SELECT business_id, unnest(categories) AS category FROM listed) r
JOIN avgs a USING (business_id) JOIN names n USING (business_id)
WHERE r.category IS NOT NULL
