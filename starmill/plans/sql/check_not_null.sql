SELECT category, review_id, column_name
FROM (
    SELECT category, review_id,
           unnest(['review_id', 'asin', 'user_id', 'overall_rating', 'review_time']) AS column_name,
           unnest([review_id, asin, user_id, overall_rating::VARCHAR, review_time::VARCHAR]) AS content
    FROM raw_reviews
)
WHERE content IS NULL
