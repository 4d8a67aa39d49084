WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
    AND isfinite(stars) AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
), days AS (
  SELECT DISTINCT business_id, date AS day FROM kept
), splits AS (
  SELECT d.business_id, d.day, count(*) FILTER (WHERE k.date < d.day) AS b, count(*) FILTER (WHERE k.date >= d.day) AS a,
         avg(k.stars) FILTER (WHERE k.date < d.day) AS before_avg, avg(k.stars) FILTER (WHERE k.date >= d.day) AS after_avg
  FROM days d JOIN kept k ON k.business_id = d.business_id
  GROUP BY d.business_id, d.day
), weighed AS (
  SELECT *, b * a / (b + a) * (after_avg - before_avg) * (after_avg - before_avg) AS weight FROM splits WHERE b > 0
), heaviest AS (
  SELECT *, max(weight) OVER (PARTITION BY business_id) AS greatest FROM weighed
)
SELECT business_id, day AS shift_date, b AS before_reviews, a AS after_reviews, before_avg, after_avg
FROM heaviest
WHERE greatest - weight <= 1e-9 OR greatest - weight <= 1e-9 * greatest
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY day) = 1
