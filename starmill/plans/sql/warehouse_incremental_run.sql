-- uses: reviews_of_two_runs
WITH trends AS (
    SELECT product_id, list(rating ORDER BY review_month DESC NULLS FIRST) AS ratings
    FROM (SELECT product_id, review_month, avg(overall_rating) AS rating FROM reviews_of_two_runs GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_id, first(category ORDER BY _loaded_at DESC, category) AS product_category,
       count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date,
       any_value(ratings)[1] AS latest_month_rating, any_value(ratings)[2] AS previous_month_rating,
       bool_or(is_later) AS refreshed
FROM reviews_of_two_runs JOIN trends USING (product_id)
GROUP BY product_id
