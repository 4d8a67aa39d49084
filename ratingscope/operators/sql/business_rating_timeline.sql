SELECT business_id, list(struct_pack(year := year, avg_stars := avg_stars) ORDER BY year) AS timeline
FROM (SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
      FROM (SELECT * FROM review WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND user_id IN (SELECT user_id FROM users WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT)) AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)) WHERE length(date) >= 4 GROUP BY 1, 2)
GROUP BY business_id
