-- Keys of aggregates and derived classes cannot fail, so those checks are left out.
-- uses: reviews, listings, vote_outliers
WITH checked AS (
    SELECT category AS model, review_id, asin, overall_rating FROM raw_reviews
    UNION ALL SELECT 'fact_reviews', review_id, asin, overall_rating FROM reviews
)
SELECT model, 'between' AS check_name, review_id AS subject, asin AS product_id, overall_rating AS observed
    FROM checked WHERE overall_rating NOT BETWEEN 1 AND 5
UNION ALL SELECT model, 'not_null', review_id, asin, NULL FROM checked WHERE review_id IS NULL
UNION ALL SELECT model, 'unique', review_id, NULL, count(*)
    FROM checked GROUP BY model, review_id HAVING count(review_id) > 1
UNION ALL SELECT 'dim_products', 'not_null', NULL, NULL, NULL FROM listings WHERE product_id IS NULL
UNION ALL SELECT 'fact_reviews', 'rating_range', review_id, asin, overall_rating
    FROM reviews WHERE overall_rating NOT BETWEEN 1 AND 5
UNION ALL SELECT 'fact_reviews', 'review_length', review_id, asin, review_length
    FROM reviews WHERE review_length > 10000
UNION ALL SELECT 'fact_reviews', 'vote_outliers', review_id, product_id, helpful_vote FROM vote_outliers
UNION ALL SELECT DISTINCT 'staging', 'completeness', 'stg_' || category, NULL, NULL
    FROM raw_reviews WHERE review_id || asin || user_id || overall_rating IS NULL
UNION ALL SELECT 'staging', 'table_freshness', 'stg_' || category, NULL,
    date_sub('hour', max(_loaded_at), TIMESTAMP '2024-07-01') AS hours
    FROM raw_reviews GROUP BY category HAVING hours > 48
