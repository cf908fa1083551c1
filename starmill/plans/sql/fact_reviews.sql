-- uses: reviews, listings
SELECT review_id, product_id, reviewer_id, reviewer_name, overall_rating, review_time, helpful_vote,
       verified_purchase, review_length, coalesce(helpful_vote > 0, false) AS is_helpful, product_category,
       reviews._loaded_at,
       if(overall_rating >= 4, 'positive', if(overall_rating <= 2, 'negative', 'neutral')) AS sentiment,
       review_month
FROM reviews JOIN listings USING (product_id)
