-- uses: reviews
SELECT product_id, review_month, count(*) AS review_count, avg(overall_rating) AS monthly_avg_rating,
       count(*) FILTER (overall_rating >= 4) AS positive_reviews,
       count(*) FILTER (overall_rating <= 2) AS negative_reviews
FROM reviews
GROUP BY ALL
