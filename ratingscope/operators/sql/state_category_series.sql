SELECT state AS State, category AS Category, avg(stars) AS Value
FROM (SELECT state, stars, unnest(categories) AS category FROM business
      WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND categories IS NOT NULL)
WHERE category IS NOT NULL
GROUP BY state, category
QUALIFY row_number() OVER (PARTITION BY state ORDER BY avg(stars) DESC, category) <= 10
