WITH y AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars, count(*) AS reviews
  FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4 GROUP BY 1, 2
)
SELECT category, year,
       CAST(row_number() OVER (PARTITION BY category, year ORDER BY avg_stars DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_stars, reviews
FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN y USING (business_id) QUALIFY rank <= 5
