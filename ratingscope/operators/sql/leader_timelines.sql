WITH overall AS (SELECT business_id, avg(stars) AS s FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) GROUP BY 1),
leaders AS (
  SELECT category, business_id, name,
         row_number() OVER (PARTITION BY category ORDER BY s DESC, business_id) AS rank
  FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN overall USING (business_id) JOIN (SELECT business_id, max(name) AS name FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL GROUP BY business_id) USING (business_id)
  QUALIFY rank <= 5
), tl AS (
  SELECT business_id, list(struct_pack(year := year, avg_stars := avg_stars) ORDER BY year) AS timeline
  FROM (SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
        FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4 GROUP BY 1, 2)
  GROUP BY business_id
)
SELECT category, business_id, name, timeline FROM leaders JOIN tl USING (business_id)
