WITH m AS (
  SELECT DISTINCT business_id, category
  FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL)
  WHERE category IS NOT NULL
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM m a JOIN m b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
