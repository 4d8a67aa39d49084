SELECT business_id, name, category
FROM (SELECT business_id, name, unnest(categories) AS category
      FROM business
      WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL)
WHERE category IS NOT NULL
