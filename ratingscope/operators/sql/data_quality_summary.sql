WITH bid AS (SELECT business_id, count(*) AS n FROM business WHERE business_id IS NOT NULL GROUP BY 1),
uid AS (SELECT user_id, count(*) AS n FROM users GROUP BY 1)
SELECT 'business' AS source, 'null_id' AS "check", count(*) FILTER (WHERE business_id IS NULL) AS rows FROM business
UNION ALL SELECT 'business', 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM bid
UNION ALL SELECT 'business', 'bad_stars',
  count(*) FILTER (WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5) FROM business
UNION ALL SELECT 'business', 'no_category',
  count(*) FILTER (WHERE categories IS NULL OR len(list_filter(categories, lambda x: x IS NOT NULL)) = 0) FROM business
UNION ALL SELECT 'review', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM review)) FROM review
UNION ALL SELECT 'review', 'bad_stars',
  count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)) FROM review
UNION ALL SELECT 'review', 'bad_date', count(*) FILTER (WHERE date IS NULL OR NOT coalesce((regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL), false)) FROM review
UNION ALL SELECT 'review', 'unknown_business',
  count(*) FILTER (WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)) FROM review
UNION ALL SELECT 'review', 'unknown_user',
  count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users)) FROM review
UNION ALL SELECT 'users', 'repeated_id', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM uid
UNION ALL SELECT 'users', 'bad_average',
  count(*) FILTER (WHERE average_stars IS NULL OR isnan(average_stars) OR average_stars < 1 OR average_stars > 5) FROM users
UNION ALL SELECT 'users', 'no_votes', count(*) FILTER (WHERE votes IS NULL OR votes.useful IS NULL) FROM users
