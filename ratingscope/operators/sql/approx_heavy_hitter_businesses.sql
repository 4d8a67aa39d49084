WITH counts AS (SELECT business_id, count(*) AS reviews FROM review WHERE business_id IS NOT NULL GROUP BY 1)
SELECT business_id, reviews FROM counts WHERE reviews >= 0.01 * (SELECT sum(reviews) FROM counts)
