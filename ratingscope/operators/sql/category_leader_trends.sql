WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1
      AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
), listed AS (
  SELECT * FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
), member AS (
  SELECT DISTINCT category, business_id
  FROM (SELECT business_id, unnest(categories) AS category FROM listed)
  WHERE category IS NOT NULL
), names AS (
  SELECT business_id, max(name) AS name FROM listed GROUP BY business_id
), overall AS (
  SELECT business_id, avg(stars) AS overall_stars FROM kept GROUP BY business_id
), ranked AS (
  SELECT category, CAST(row_number() OVER (
           PARTITION BY category ORDER BY overall_stars DESC, business_id) AS INTEGER) AS rank,
         business_id, name, overall_stars
  FROM member JOIN overall USING (business_id) JOIN names USING (business_id)
  QUALIFY rank <= 5
), yearly AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
  FROM kept WHERE length(date) >= 4 GROUP BY 1, 2
)
SELECT category, rank, business_id, name, overall_stars, year, avg_stars
FROM ranked JOIN yearly USING (business_id)
