WITH v AS (
  SELECT m.category, k.stars FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) m JOIN (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) k USING (business_id)
), ranked AS (
  SELECT category, stars, row_number() OVER (PARTITION BY category ORDER BY stars) AS r,
         count(*) OVER (PARTITION BY category) AS n
  FROM v
)
SELECT category, max(n) AS reviews,
       max(stars) FILTER (WHERE r = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(stars) FILTER (WHERE r = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM ranked GROUP BY category
