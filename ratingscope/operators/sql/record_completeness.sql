SELECT 'trust' AS consumer, 'users' AS source,
       count(*) FILTER (WHERE user_id IS NOT NULL AND votes.useful IS NOT NULL AND review_count IS NOT NULL
                        AND average_stars IS NOT NULL AND NOT isnan(average_stars)) AS kept,
       count(*) - kept AS dropped
FROM users
UNION ALL
SELECT 'task1_business', 'business',
       count(*) FILTER (WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL) AS kept,
       count(*) - kept
FROM business
UNION ALL
SELECT 'state_tasks', 'business',
       count(*) FILTER (WHERE state IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
                        AND categories IS NOT NULL) AS kept,
       count(*) - kept
FROM business
UNION ALL
SELECT 'overall_average', 'review',
       count(*) FILTER (WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL
                        AND NOT isnan(stars)) AS kept,
       count(*) - kept
FROM review
UNION ALL
SELECT 'yearly_average', 'review',
       count(*) FILTER (WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL
                        AND NOT isnan(stars) AND length(date) >= 4) AS kept,
       count(*) - kept
FROM review
