-- The raw rows under their business names.
SELECT * EXCLUDE (unix_review_time) RENAME (asin AS product_id, user_id AS reviewer_id, summary AS review_title),
       length(review_text)::INT AS review_length, coalesce(helpful_vote > 0, false) AS is_helpful
FROM raw_reviews
