WITH m AS (
  SELECT DISTINCT state, category, business_id
  FROM (SELECT state, business_id, unnest(categories) AS category FROM business
        WHERE business_id IS NOT NULL AND state IS NOT NULL AND categories IS NOT NULL)
  WHERE category IS NOT NULL
), a AS (SELECT business_id, avg(stars) AS avg_stars FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) GROUP BY 1)
SELECT state, category,
       CAST(row_number() OVER (PARTITION BY state, category ORDER BY avg_stars DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_stars
FROM m JOIN a USING (business_id) QUALIFY rank <= 5
