-- uses: reviews, marts
SELECT product_id, product_category, review_count, avg_rating, total_helpful_votes, last_review_date,
       latest_month_rating, previous_month_rating,
       product_id IN (SELECT product_id FROM reviews WHERE NOT is_old) AS refreshed
FROM marts
WHERE scope = 'all'
