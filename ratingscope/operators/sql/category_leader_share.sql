WITH a AS (SELECT business_id, avg(stars) AS avg_stars, count(*) AS reviews FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) GROUP BY 1),
m AS (SELECT category, business_id, avg_stars, reviews FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN a USING (business_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY avg_stars DESC, business_id) AS rank FROM m)
SELECT category, sum(reviews) AS reviews, sum(CASE WHEN rank <= 5 THEN reviews ELSE 0 END) AS leader_reviews,
       sum(CASE WHEN rank <= 5 THEN reviews ELSE 0 END) / sum(reviews) AS share
FROM r GROUP BY category
