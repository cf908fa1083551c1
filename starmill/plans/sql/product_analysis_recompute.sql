-- uses: reviews, marts
WITH touched AS (
    SELECT product_id, (max(review_time) >= (SELECT max(review_time) FROM reviews WHERE is_old)) IS TRUE AS refreshed
    FROM reviews GROUP BY product_id
)
SELECT product_id, product_category, review_count, avg_rating, total_helpful_votes, last_review_date,
       latest_month_rating, previous_month_rating, refreshed
FROM marts JOIN touched USING (product_id)
WHERE scope = if(refreshed, 'all', 'old')
