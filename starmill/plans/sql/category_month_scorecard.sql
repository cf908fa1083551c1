-- uses: reviews, listings
SELECT product_category, review_month, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       count(DISTINCT asin) AS product_count, avg(overall_rating) AS avg_rating,
       count(*) FILTER (overall_rating >= 4) AS positive_reviews,
       count(*) FILTER (overall_rating IS NULL OR (overall_rating > 2 AND overall_rating < 4)) AS neutral_reviews,
       count(*) FILTER (overall_rating <= 2) AS negative_reviews,
       count(*) FILTER (verified_purchase) AS verified_reviews, count(*) FILTER (helpful_vote > 0) AS helpful_reviews
FROM reviews JOIN listings USING (product_id)
GROUP BY ALL
