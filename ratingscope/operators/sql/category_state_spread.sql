WITH m AS (
  SELECT category, state, avg(stars) AS avg_stars
  FROM (SELECT state, unnest(categories) AS category, stars FROM business
        WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND categories IS NOT NULL)
  WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT category, count(*) AS states,
       arg_min(state, (-avg_stars, state)) AS best_state, max(avg_stars) AS best_avg,
       arg_min(state, (avg_stars, state)) AS worst_state, min(avg_stars) AS worst_avg,
       max(avg_stars) - min(avg_stars) AS spread
FROM m GROUP BY category
