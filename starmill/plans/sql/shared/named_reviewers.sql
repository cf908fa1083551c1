-- The figures of each pair of reviewer id and name.
-- uses: reviews
SELECT reviewer_id, reviewer_name, count(DISTINCT asin) AS products_reviewed,
       avg(overall_rating) AS avg_rating, sum(helpful_vote)::BIGINT AS total_helpful_votes,
       min(review_time) AS first_review_date, max(review_time) AS last_review_date,
       (epoch_us(last_review_date) - epoch_us(first_review_date)) // 86400000000 AS reviewer_tenure_days,
       if(products_reviewed > 10, 'power_reviewer', if(products_reviewed > 3, 'active_reviewer', 'casual_reviewer'))
           AS reviewer_type
FROM reviews
GROUP BY reviewer_id, reviewer_name
