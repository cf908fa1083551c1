-- uses: reviews_of_two_runs
WITH judged AS (
    SELECT *, max(review_time) OVER product AS newest, count(*) OVER product AS fact_rows,
           coalesce(newest >= (SELECT max(review_time) FROM reviews_of_two_runs WHERE NOT is_later), false) AS refreshed
    FROM reviews_of_two_runs
    WINDOW product AS (PARTITION BY product_id)
), trends AS (
    SELECT product_id, list(rating ORDER BY review_month DESC NULLS FIRST) AS ratings
    FROM (
        SELECT product_id, review_month, avg(overall_rating) AS rating FROM judged
        WHERE if(refreshed, review_time >= TIMESTAMP '2024-06-01', NOT is_later) GROUP BY ALL
    )
    GROUP BY ALL
), categories AS (
    SELECT product_id, first(category ORDER BY _loaded_at DESC, category) AS product_category
    FROM judged WHERE refreshed OR NOT is_later GROUP BY ALL
)
SELECT product_id, product_category, count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date,
       any_value(ratings)[1] AS latest_month_rating, any_value(ratings)[2] AS previous_month_rating,
       refreshed, fact_rows
FROM judged JOIN categories USING (product_id) LEFT JOIN trends USING (product_id)
WHERE if(refreshed, review_time = newest, NOT is_later)
GROUP BY product_id, product_category, refreshed, fact_rows
