WITH k AS (SELECT business_id, substring(date, 1, 4) AS year, stars FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4),
m AS (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL)
SELECT category, year, count(*) AS reviews, count(DISTINCT business_id) AS businesses, avg(stars) AS avg_stars
FROM m JOIN k USING (business_id) GROUP BY 1, 2
