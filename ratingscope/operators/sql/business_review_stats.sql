WITH r AS (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM review WHERE business_id IS NOT NULL),
t AS (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
SELECT business_id, count(*) AS reviews,
       count(*) FILTER (WHERE user_id IN (SELECT user_id FROM t)) AS trusted_reviews,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS avg_stars,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM t)) AS trusted_avg,
       min(date) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS first_date,
       max(date) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS last_date
FROM r GROUP BY business_id
