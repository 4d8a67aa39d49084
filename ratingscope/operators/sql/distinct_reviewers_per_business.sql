SELECT business_id, count(DISTINCT user_id) AS reviewers, count(DISTINCT review_id) AS reviews
FROM review WHERE business_id IS NOT NULL GROUP BY business_id
