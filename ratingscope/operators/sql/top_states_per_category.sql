SELECT category, CAST(row_number() OVER (
         PARTITION BY category ORDER BY avg(stars) DESC, state) AS INTEGER) AS rank,
       state, avg(stars) AS avg_stars
FROM (SELECT state, stars, unnest(categories) AS category FROM business
      WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
        AND categories IS NOT NULL)
WHERE category IS NOT NULL
GROUP BY state, category QUALIFY rank <= 3
