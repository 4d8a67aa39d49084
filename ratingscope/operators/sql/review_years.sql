SELECT review_id, business_id, user_id,
       CASE WHEN length(date) >= 4 THEN substring(date, 1, 4) END AS year, stars
FROM review
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND NOT isnan(stars)
