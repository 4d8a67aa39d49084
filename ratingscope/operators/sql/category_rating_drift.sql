WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
), yearly AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
  FROM kept WHERE length(date) >= 4 GROUP BY 1, 2
), member AS (
  SELECT DISTINCT category, business_id
  FROM (SELECT business_id, unnest(categories) AS category FROM business
        WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL)
  WHERE category IS NOT NULL
), leaders AS (
  SELECT category, year, avg_stars FROM member JOIN yearly USING (business_id)
  WHERE regexp_full_match(year, '[0-9]{4}')
  QUALIFY row_number() OVER (PARTITION BY category, year ORDER BY avg_stars DESC, business_id) <= 5
), means AS (
  SELECT category, year, avg(avg_stars) AS mean FROM leaders GROUP BY category, year
)
SELECT category, min(year) AS first_year, max(year) AS last_year, arg_min(mean, year) AS first_avg,
       arg_max(mean, year) AS last_avg, arg_max(mean, year) - arg_min(mean, year) AS change
FROM means GROUP BY category
