WITH m AS (
  SELECT DISTINCT business_id, category
  FROM (SELECT business_id, unnest(categories) AS category FROM business WHERE business_id IS NOT NULL)
  WHERE category IS NOT NULL
), r AS (
  SELECT DISTINCT review_id, business_id, stars FROM review
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
)
SELECT category, stars, count(*) AS reviews FROM m JOIN r USING (business_id) GROUP BY 1, 2
