WITH kept AS (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)),
avg AS (SELECT business_id FROM kept GROUP BY 1),
yearly AS (SELECT business_id, substring(date, 1, 4) FROM kept WHERE length(date) >= 4 GROUP BY 1, 2),
ranked AS (
  SELECT category, business_id,
         row_number() OVER (PARTITION BY category ORDER BY a DESC, business_id) AS rank
  FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN (SELECT business_id, avg(stars) AS a FROM kept GROUP BY 1) USING (business_id)
)
SELECT 'trusted_ids' AS stage, count(*) AS rows FROM (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5 GROUP BY user_id)
UNION ALL SELECT 'business_avg', count(*) FROM avg
UNION ALL SELECT 'yearly_avg', count(*) FROM yearly
UNION ALL SELECT 'leaders', count(*) FROM ranked WHERE rank <= 5
