SELECT DISTINCT review_id, business_id, user_id, stars, date FROM review
