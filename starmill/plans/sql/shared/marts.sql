-- The product mart over all reviews (scope 'all'), and over those loaded before the cutoff ('old').
-- uses: reviews
WITH scoped AS (
    SELECT 'all' AS scope, * FROM reviews UNION ALL SELECT 'old', * FROM reviews WHERE is_old
), trends AS (
    SELECT scope, product_id, list(rating ORDER BY review_month DESC NULLS FIRST) AS ratings
    FROM (SELECT scope, product_id, review_month, avg(overall_rating) AS rating FROM scoped GROUP BY ALL)
    GROUP BY ALL
)
SELECT scope, product_id, first(category ORDER BY _loaded_at DESC, category) AS product_category,
       count(*) AS review_count, avg(overall_rating) AS avg_rating,
       count(*) FILTER (overall_rating >= 4) AS positive_reviews,
       count(*) FILTER (overall_rating <= 2) AS negative_reviews,
       sum(helpful_vote)::BIGINT AS total_helpful_votes,
       min(review_time) AS first_review_date, max(review_time) AS last_review_date,
       avg(length(review_text)) AS avg_review_length,
       positive_reviews / review_count AS positive_review_ratio,
       negative_reviews / review_count AS negative_review_ratio,
       total_helpful_votes / review_count AS avg_helpful_votes_per_review,
       any_value(ratings)[1] AS latest_month_rating, any_value(ratings)[2] AS previous_month_rating
FROM scoped JOIN trends USING (scope, product_id)
GROUP BY scope, product_id
