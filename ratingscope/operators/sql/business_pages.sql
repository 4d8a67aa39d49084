WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
), overall AS (
  SELECT business_id, avg(stars) AS avg_stars, count(*) AS reviews FROM kept GROUP BY business_id
), timelines AS (
  SELECT business_id, list(struct_pack(year := year, avg_stars := avg_stars) ORDER BY year) AS timeline
  FROM (SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars FROM kept
        WHERE length(date) >= 4 GROUP BY 1, 2)
  GROUP BY business_id
), member AS (
  SELECT DISTINCT category, business_id
  FROM (SELECT business_id, unnest(categories) AS category FROM business
        WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL)
  WHERE category IS NOT NULL
), places AS (
  SELECT category, business_id,
         CAST(row_number() OVER (PARTITION BY category ORDER BY avg_stars DESC, business_id) AS INTEGER) AS place,
         count(*) OVER (PARTITION BY category) AS members
  FROM member JOIN overall USING (business_id)
), standings AS (
  SELECT business_id, list(struct_pack(category := category, place := place, members := members) ORDER BY category) AS standings
  FROM places GROUP BY business_id
), profiles AS (
  SELECT b.business_id, max(b.name) AS name FROM business b
  WHERE b.business_id IS NOT NULL AND b.name IS NOT NULL AND b.categories IS NOT NULL GROUP BY b.business_id
), held AS (
  SELECT business_id, list(category ORDER BY category) AS categories FROM member GROUP BY business_id
)
SELECT business_id, name, coalesce(categories, []) AS categories, coalesce(reviews, 0) AS reviews, avg_stars,
       coalesce(timeline, []) AS timeline, coalesce(standings, []) AS standings
FROM profiles LEFT JOIN held USING (business_id) LEFT JOIN overall USING (business_id)
LEFT JOIN timelines USING (business_id) LEFT JOIN standings USING (business_id)
