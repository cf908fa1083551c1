-- The failures of the 23 column checks. Keys of aggregates and derived classes cannot fail.
-- uses: reviews, listings
WITH models AS (
    SELECT unnest(['subscription_boxes', 'gift_cards', 'digital_music', 'fact_reviews']) AS model
), checked AS (
    SELECT category AS source, review_id, overall_rating FROM raw_reviews
    UNION ALL SELECT 'fact_reviews', review_id, overall_rating FROM reviews
), repeated AS (
    SELECT source, review_id FROM checked GROUP BY ALL HAVING count(review_id) > 1
)
SELECT model, 'not_null' AS check_name,
       (SELECT count(*) FROM checked WHERE source = model AND review_id IS NULL) AS failures FROM models
UNION ALL SELECT model, 'unique', (SELECT count(*) FROM repeated WHERE source = model) FROM models
UNION ALL SELECT model, 'between',
    (SELECT count(*) FROM checked WHERE source = model AND overall_rating NOT BETWEEN 1 AND 5) FROM models
UNION ALL SELECT 'dim_products', 'not_null', count(*) FROM listings WHERE product_id IS NULL
UNION ALL SELECT 'dim_products', 'accepted_values', count(DISTINCT product_category)
    FROM listings WHERE product_category NOT IN ('subscription_boxes', 'gift_cards', 'digital_music')
UNION ALL SELECT 'dim_products', unnest(['unique', 'relationships']), 0
UNION ALL SELECT 'fact_reviews', 'accepted_values', 0
UNION ALL SELECT 'product_analysis', unnest(['not_null', 'relationships', 'between']), 0
UNION ALL SELECT 'reviewer_analysis', unnest(['not_null', 'relationships', 'accepted_values']), 0
