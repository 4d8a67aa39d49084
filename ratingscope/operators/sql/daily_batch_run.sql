WITH kept AS (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)),
ranked AS (
  SELECT category, business_id,
         row_number() OVER (PARTITION BY category ORDER BY a DESC, business_id) AS rank
  FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN (SELECT business_id, avg(stars) AS a FROM kept GROUP BY 1) USING (business_id)
),
dated AS (SELECT DISTINCT business_id FROM kept WHERE length(date) >= 4),
c AS (
  SELECT state, category FROM (SELECT state, unnest(categories) AS category FROM business
    WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND categories IS NOT NULL)
  WHERE category IS NOT NULL
)
SELECT 'task1' AS output, count(*) AS rows FROM ranked JOIN dated USING (business_id) WHERE rank <= 5
UNION ALL SELECT 'task2', count(DISTINCT state) FROM c
UNION ALL SELECT 'task3', count(DISTINCT category) FROM c
