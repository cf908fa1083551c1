-- uses: reviews, listings, named_reviewers
SELECT 'stg_' || name AS model, 'warehouse_staging' AS schema_name, 'view' AS materialization,
       (SELECT count(*) FROM raw_reviews WHERE category = name) AS row_count
FROM (SELECT unnest(['subscription_boxes', 'gift_cards', 'digital_music']) AS name)
UNION ALL SELECT 'dim_products', 'warehouse_core', 'table', count(*) FROM listings
UNION ALL SELECT 'fact_reviews', 'warehouse_core', 'table', count(*) FROM reviews
UNION ALL SELECT 'dim_reviewers', 'warehouse_core', 'table', count(*) FROM named_reviewers
UNION ALL SELECT 'product_analysis', 'warehouse_business', 'incremental', count(product_id) FROM listings
UNION ALL SELECT 'reviewer_analysis', 'warehouse_business', 'table', count(*) FROM named_reviewers
