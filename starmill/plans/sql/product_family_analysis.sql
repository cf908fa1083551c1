-- uses: reviews, listings
SELECT coalesce(listings.parent_asin, product_id) AS family_id, count(DISTINCT asin) AS product_count,
       count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes,
       count(*) FILTER (overall_rating >= 4) / count(*) AS positive_review_ratio
FROM reviews JOIN listings USING (product_id)
GROUP BY ALL
