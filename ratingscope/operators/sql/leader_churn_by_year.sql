WITH y AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
  FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4 GROUP BY 1, 2
), l AS (
  SELECT category, year, business_id
  FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN y USING (business_id)
  QUALIFY row_number() OVER (PARTITION BY category, year ORDER BY avg_stars DESC, business_id) <= 5
), yrs AS (
  SELECT category, year, lag(year) OVER (PARTITION BY category ORDER BY year) AS prev_year
  FROM (SELECT DISTINCT category, year FROM l)
)
SELECT yrs.category, yrs.year, yrs.prev_year, count(*) AS leaders,
       count(p.business_id) AS retained
FROM yrs JOIN l c ON c.category = yrs.category AND c.year = yrs.year
LEFT JOIN l p ON p.category = yrs.category AND p.year = yrs.prev_year AND p.business_id = c.business_id
WHERE yrs.prev_year IS NOT NULL
GROUP BY 1, 2, 3
