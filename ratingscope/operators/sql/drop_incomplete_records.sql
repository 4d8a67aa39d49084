WITH record AS (
  SELECT 'trust' AS consumer, user_id, votes.useful AS useful, review_count, average_stars FROM users
  WHERE user_id IS NOT NULL AND votes.useful IS NOT NULL AND review_count IS NOT NULL
    AND average_stars IS NOT NULL AND NOT isnan(average_stars)
  UNION ALL BY NAME
  SELECT 'task1_business' AS consumer, business_id, name, categories FROM business
  WHERE business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
  UNION ALL BY NAME
  SELECT 'state_tasks' AS consumer, state, stars, categories FROM business
  WHERE state IS NOT NULL AND categories IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  UNION ALL BY NAME
  SELECT 'overall_average' AS consumer, business_id, user_id, stars FROM review
  WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
  UNION ALL BY NAME
  SELECT 'yearly_average' AS consumer, business_id, user_id, stars, date FROM review
  WHERE business_id IS NOT NULL AND user_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars) AND length(date) >= 4
)
SELECT consumer, business_id, user_id, name, state, stars, date, categories, useful, review_count, average_stars
FROM record
