WITH r AS (SELECT DISTINCT review_id, business_id, user_id FROM review)
SELECT review_id, business_id, user_id,
       business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL) AS missing_business,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users) AS missing_user
FROM r
WHERE missing_business OR missing_user
