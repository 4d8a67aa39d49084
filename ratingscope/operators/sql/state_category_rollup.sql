WITH c AS (
  SELECT state, category, stars
  FROM (SELECT state, unnest(categories) AS category, stars FROM business
        WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND categories IS NOT NULL)
  WHERE category IS NOT NULL
)
SELECT 'state_category' AS level, state, category, count(*) AS contributions, avg(stars) AS avg_stars
FROM c GROUP BY state, category
UNION ALL
SELECT 'state', state, NULL, count(*), avg(stars) FROM c GROUP BY state
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(stars) FROM c
