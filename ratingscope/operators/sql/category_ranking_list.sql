WITH contributions AS (
  SELECT state, category, stars FROM (SELECT state, stars, unnest(categories) AS category FROM business
    WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND categories IS NOT NULL)
  WHERE category IS NOT NULL
), ranked AS (
  SELECT category, state, avg(stars) AS avg_stars,
         row_number() OVER (PARTITION BY category ORDER BY avg(stars) DESC, state) AS rank
  FROM contributions GROUP BY state, category QUALIFY rank <= 3
),
sci AS (SELECT *, coalesce(CASE WHEN CAST(printf('%.0e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.0e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.1e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.1e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.2e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.2e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.3e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.3e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.4e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.4e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.5e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.5e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.6e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.6e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.7e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.7e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END, CASE WHEN CAST(printf('%.8e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) AS FLOAT) = CAST(avg_stars AS FLOAT) THEN printf('%.8e', CAST(CAST(avg_stars AS FLOAT) AS DOUBLE)) END) AS sci FROM ranked),
formatted AS (SELECT *, CASE WHEN sci LIKE '-%' THEN '-' ELSE '' END || CASE WHEN CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END = '0' THEN '0.0' WHEN (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) <= 0 THEN '0.' || repeat('0', -(CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1)) || CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END WHEN (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) >= length(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END) THEN CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END || repeat('0', (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) - length(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END)) || '.0' ELSE substring(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END, 1, (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1)) || '.' || substring(CASE WHEN rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') = '' THEN '0' ELSE rtrim(replace(regexp_extract(sci, '^-?([0-9](\.[0-9]+)?)e', 1), '.', ''), '0') END, (CAST(regexp_extract(sci, 'e([+-][0-9]+)$', 1) AS INTEGER) + 1) + 1) END AS txt FROM sci)
SELECT category, string_agg(CASE WHEN (contains(state, ',') OR contains(state, '"') OR contains(state, chr(13)) OR contains(state, chr(10))) THEN ('"' || replace(state, '"', '""') || '"') ELSE state END || ',' || txt, ',' ORDER BY rank) AS ranking FROM formatted GROUP BY category
