WITH r AS (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM review WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS avg_stars,
       min(substring(date, 1, 4)) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS first_year,
       max(substring(date, 1, 4)) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)) AS last_year
FROM r GROUP BY user_id
