WITH active AS (
  SELECT DISTINCT user_id, substring(date, 1, 4) AS year FROM review
  WHERE user_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
), started AS (
  SELECT user_id, min(year) AS cohort FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort, count(*) AS reviewers FROM started GROUP BY cohort
)
SELECT cohort, year, any_value(reviewers) AS reviewers, count(*) AS active, count(*) / any_value(reviewers) AS share
FROM active JOIN started USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, year
