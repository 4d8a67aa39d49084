WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
), votes AS (
  SELECT DISTINCT review_id, useful FROM review_votes WHERE useful > 0
), weighed AS (
  SELECT k.business_id, k.stars, coalesce(v.useful, 0) AS useful FROM kept k LEFT JOIN votes v USING (review_id)
)
SELECT business_id, sum(stars * (1 + useful)) / sum(1 + useful) AS weighted_avg, avg(stars) AS avg_stars,
       CAST(sum(useful) AS BIGINT) AS useful_votes, count(*) AS reviews
FROM weighed GROUP BY business_id
