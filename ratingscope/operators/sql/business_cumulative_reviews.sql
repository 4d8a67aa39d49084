WITH c AS (
  SELECT business_id, substring(date, 1, 4) AS year, count(*) AS reviews
  FROM (SELECT DISTINCT review_id, business_id, date FROM review)
  WHERE business_id IS NOT NULL AND length(date) >= 4 GROUP BY 1, 2
)
SELECT business_id, year, reviews,
       CAST(sum(reviews) OVER (PARTITION BY business_id ORDER BY year) AS BIGINT) AS cumulative
FROM c
