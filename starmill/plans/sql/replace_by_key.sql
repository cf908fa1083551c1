SELECT category, review_id, user_id, asin, overall_rating, helpful_vote, _loaded_at
FROM raw_reviews
QUALIFY _loaded_at >= TIMESTAMP '2024-06-01' OR asin IS NULL
     OR max(_loaded_at) OVER (PARTITION BY user_id, asin) < TIMESTAMP '2024-06-01'
