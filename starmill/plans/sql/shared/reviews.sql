-- The raw rows that name a product.
SELECT *, asin AS product_id, user_id AS reviewer_id, length(review_text)::INT AS review_length,
       date_trunc('month', review_time)::TIMESTAMP AS review_month,
       _loaded_at < TIMESTAMP '2024-06-01' AS is_old
FROM raw_reviews
WHERE asin IS NOT NULL
