-- uses: marts
SELECT product_id, product_category, review_count, avg_rating, total_helpful_votes, last_review_date,
       positive_reviews, negative_reviews, latest_month_rating, previous_month_rating
FROM marts
WHERE scope = 'all'
