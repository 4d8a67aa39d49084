WITH trends AS (
WITH kept AS (
  SELECT * FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
    AND user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1
      AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5)
), listed AS (
  SELECT * FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
), member AS (
  SELECT DISTINCT category, business_id
  FROM (SELECT business_id, unnest(categories) AS category FROM listed)
  WHERE category IS NOT NULL
), names AS (
  SELECT business_id, max(name) AS name FROM listed GROUP BY business_id
), overall AS (
  SELECT business_id, avg(stars) AS overall_stars FROM kept GROUP BY business_id
), ranked AS (
  SELECT category, CAST(row_number() OVER (
           PARTITION BY category ORDER BY overall_stars DESC, business_id) AS INTEGER) AS rank,
         business_id, name, overall_stars
  FROM member JOIN overall USING (business_id) JOIN names USING (business_id)
  QUALIFY rank <= 5
), yearly AS (
  SELECT business_id, substring(date, 1, 4) AS year, avg(stars) AS avg_stars
  FROM kept WHERE length(date) >= 4 GROUP BY 1, 2
)
SELECT category, rank, business_id, name, overall_stars, year, avg_stars
FROM ranked JOIN yearly USING (business_id)
),
sci AS (SELECT *, coalesce(CASE WHEN CAST(printf('%.0e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.0e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.1e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.1e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.2e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.2e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.3e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.3e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.4e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.4e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.5e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.5e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.6e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.6e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.7e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.7e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.8e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.8e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END) AS sci FROM trends),
formatted AS (SELECT *, CASE WHEN sci LIKE '-%' THEN '-' ELSE '' END || CASE WHEN CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END = '0' THEN '0.0' WHEN (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) <= 0 THEN '0.' || repeat('0', -(CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1)) || CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END WHEN (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) >= length(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END) THEN CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END || repeat('0', (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) - length(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END)) || '.0' ELSE substring(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END, 1, (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1)) || '.' || substring(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END, (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) + 1) END AS txt FROM sci)
SELECT category, business_id, any_value(CASE WHEN (contains(name, ',') OR contains(name, '"') OR contains(name, chr(13)) OR contains(name, chr(10))) THEN ('"' || replace(name, '"', '""') || '"') ELSE name END) || ',' || string_agg(year || ',' || txt, ',' ORDER BY year) AS line
FROM formatted GROUP BY category, business_id
