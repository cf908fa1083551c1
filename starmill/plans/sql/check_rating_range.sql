SELECT review_id, overall_rating FROM raw_reviews WHERE asin IS NOT NULL AND overall_rating NOT BETWEEN 1 AND 5
