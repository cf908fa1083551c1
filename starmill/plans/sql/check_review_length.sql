SELECT review_id, length(review_text)::INT AS review_length
FROM raw_reviews
WHERE asin IS NOT NULL AND length(review_text) > 10000
