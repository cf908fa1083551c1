SELECT DISTINCT ON (user_id, asin)
       user_id, asin, category, review_id, review_time, overall_rating, helpful_vote, review_text, _loaded_at
FROM raw_reviews
ORDER BY review_time DESC NULLS LAST, _loaded_at DESC, category, review_id
