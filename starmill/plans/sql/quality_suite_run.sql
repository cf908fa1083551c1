-- uses: column_failures, vote_outliers
SELECT *, if(failures > 0, 'fail', 'pass') AS status
FROM (
    FROM column_failures
    UNION ALL SELECT 'fact_reviews', 'rating_range', count(*) FROM reviews WHERE overall_rating NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'fact_reviews', 'review_length', count(*) FROM reviews WHERE length(review_text) > 10000
    UNION ALL SELECT 'fact_reviews', 'vote_outliers', count(*) FROM vote_outliers
    UNION ALL SELECT 'staging', 'completeness', count(DISTINCT category) FROM raw_reviews
        WHERE review_id || asin || user_id || overall_rating IS NULL
    UNION ALL SELECT 'staging', 'table_freshness',
        count(DISTINCT category)
            - count(DISTINCT category) FILTER (_loaded_at > TIMESTAMP '2024-07-01' - INTERVAL 49 HOUR)
        FROM raw_reviews
)
