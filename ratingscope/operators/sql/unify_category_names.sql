WITH spellings AS (
  SELECT spelling, count(*) AS records
  FROM (SELECT unnest(list_distinct(categories)) AS spelling FROM business)
  WHERE spelling IS NOT NULL GROUP BY spelling
), tidied AS (
  SELECT *, trim(regexp_replace(spelling, '[\x09-\x0D\x20]+', ' ', 'g'), ' ') AS tidy FROM spellings
)
SELECT spelling, first_value(tidy) OVER (PARTITION BY lower(tidy) ORDER BY records DESC, spelling) AS name, records
FROM tidied
