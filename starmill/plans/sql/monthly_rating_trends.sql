-- uses: reviews
SELECT product_id, review_month, count(*) AS review_count, avg(overall_rating) AS monthly_avg_rating,
       lead(monthly_avg_rating) OVER newest_first AS previous_month_rating
FROM reviews
GROUP BY product_id, review_month
WINDOW newest_first AS (PARTITION BY product_id ORDER BY review_month DESC NULLS FIRST)
