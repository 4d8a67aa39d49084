WITH l AS (
  SELECT business_id, avg(stars) AS listed_stars FROM business
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) GROUP BY 1
), t AS (SELECT business_id, avg(stars) AS trusted_avg FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) GROUP BY 1)
SELECT business_id, listed_stars, trusted_avg, trusted_avg - listed_stars AS gap
FROM l JOIN t USING (business_id)
