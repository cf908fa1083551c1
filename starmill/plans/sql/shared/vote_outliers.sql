-- The reviews whose votes are extreme for their product.
-- uses: reviews
SELECT product_id, review_id, helpful_vote, avg(helpful_vote) OVER product AS avg_helpful_votes,
       stddev_samp(helpful_vote) OVER product AS stddev_helpful_votes,
       (helpful_vote - avg_helpful_votes) / stddev_helpful_votes AS z_score
FROM reviews
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product > 10 AND stddev_helpful_votes > 0 AND round(abs(z_score), 9) > 3
