WITH listed AS (
  SELECT * FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
), cats AS (
  SELECT business_id, list_sort(list(DISTINCT category)) AS categories
  FROM (SELECT business_id, unnest(categories) AS category FROM listed)
  WHERE category IS NOT NULL
  GROUP BY business_id
)
SELECT l.business_id, max(l.name) AS name,
       coalesce(any_value(c.categories), CAST([] AS VARCHAR[])) AS categories,
       count(*) AS records
FROM listed l LEFT JOIN cats c USING (business_id)
GROUP BY l.business_id
