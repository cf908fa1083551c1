-- uses: reviews, monthly_marks
WITH refreshes AS (
    SELECT product_id, max(run_month) AS refreshed_month
    FROM reviews JOIN monthly_marks ON date_trunc('month', _loaded_at) = run_month
    WHERE is_first_run OR review_time >= mark
    GROUP BY product_id
)
SELECT product_id, count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date, refreshed_month
FROM reviews JOIN refreshes USING (product_id)
WHERE _loaded_at < refreshed_month + INTERVAL 1 MONTH
GROUP BY product_id, refreshed_month
