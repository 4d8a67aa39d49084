SELECT category, state, avg(stars) AS avg_stars, count(*) AS businesses
FROM (SELECT state, unnest(categories) AS category, stars
      FROM business
      WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
        AND categories IS NOT NULL)
WHERE category IS NOT NULL
GROUP BY state, category
