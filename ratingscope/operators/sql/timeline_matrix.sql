WITH overall AS (SELECT business_id, avg(stars) AS s FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) GROUP BY 1),
leaders AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY s DESC, business_id) AS INTEGER) AS rank,
         business_id, name
  FROM (SELECT DISTINCT category, business_id FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) WHERE category IS NOT NULL) JOIN overall USING (business_id) JOIN (SELECT business_id, max(name) AS name FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL GROUP BY business_id) USING (business_id)
  QUALIFY rank <= 5
), y AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
  FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4 GROUP BY 1, 2
)
SELECT category, rank, business_id, name , max(avg_stars) FILTER (WHERE year = '2005') AS y2005, max(avg_stars) FILTER (WHERE year = '2006') AS y2006, max(avg_stars) FILTER (WHERE year = '2007') AS y2007, max(avg_stars) FILTER (WHERE year = '2008') AS y2008, max(avg_stars) FILTER (WHERE year = '2009') AS y2009, max(avg_stars) FILTER (WHERE year = '2010') AS y2010, max(avg_stars) FILTER (WHERE year = '2011') AS y2011, max(avg_stars) FILTER (WHERE year = '2012') AS y2012, max(avg_stars) FILTER (WHERE year = '2013') AS y2013, max(avg_stars) FILTER (WHERE year = '2014') AS y2014, max(avg_stars) FILTER (WHERE year = '2015') AS y2015, max(avg_stars) FILTER (WHERE year = '2016') AS y2016
FROM leaders LEFT JOIN y USING (business_id)
GROUP BY category, rank, business_id, name
