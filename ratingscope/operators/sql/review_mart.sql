WITH listed AS (
  SELECT * FROM business WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
), pooled AS (
  SELECT business_id, max(name) AS name, max(state) AS state FROM listed GROUP BY business_id
), held AS (
  SELECT business_id, list_sort(list(DISTINCT category)) AS categories
  FROM (SELECT business_id, unnest(categories) AS category FROM listed) WHERE category IS NOT NULL
  GROUP BY business_id
)
SELECT r.review_id, r.business_id, r.user_id, r.stars, r.date,
       CASE WHEN length(r.date) >= 4 THEN substring(r.date, 1, 4) END AS year, p.name, p.state,
       CASE WHEN p.business_id IS NOT NULL THEN coalesce(h.categories, CAST([] AS VARCHAR[])) END AS categories,
       coalesce(r.user_id IN (SELECT user_id FROM users
    WHERE votes.useful > 0 AND review_count > 1 AND NOT isnan(CAST(average_stars AS FLOAT))
      AND CAST(average_stars AS FLOAT) > 1 AND CAST(average_stars AS FLOAT) < 5), false) AS trusted
FROM (SELECT DISTINCT * FROM review) r LEFT JOIN pooled p USING (business_id) LEFT JOIN held h USING (business_id)
