SELECT substring(date, 1, 7) AS month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       count(DISTINCT business_id) AS businesses,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars)) AS avg_stars
FROM (SELECT DISTINCT review_id, business_id, user_id, stars, date FROM review)
WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
GROUP BY 1
