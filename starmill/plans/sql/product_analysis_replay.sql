-- uses: reviews, monthly_marks
WITH counted AS (
    SELECT * FROM reviews JOIN monthly_marks ON _loaded_at < run_month + INTERVAL 1 MONTH
    WHERE is_first_run OR review_time >= mark
    QUALIFY is_first_run OR review_time = max(review_time) OVER (PARTITION BY product_id, run_month)
)
SELECT product_id, count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date,
       run_month AS refreshed_month
FROM counted
GROUP BY product_id, run_month
QUALIFY run_month = max(run_month) OVER (PARTITION BY product_id)
