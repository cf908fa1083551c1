-- uses: reviews
SELECT reviewer_id, product_id, review_time, count(*) AS copies, min(_loaded_at) AS first_loaded_at,
       max(_loaded_at) AS last_loaded_at
FROM reviews
GROUP BY ALL
HAVING count(review_time) > 1
