-- uses: reviews, marts
WITH newest AS (
    SELECT * FROM reviews
    WHERE review_time >= (SELECT max(review_time) FROM reviews WHERE is_old)
    QUALIFY rank() OVER (PARTITION BY product_id ORDER BY review_time DESC) = 1
), recent AS (
    SELECT product_id, list(rating ORDER BY review_month DESC) AS ratings
    FROM (
        SELECT product_id, review_month, avg(overall_rating) AS rating
        FROM reviews WHERE review_time >= TIMESTAMP '2024-05-01' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT product_id, product_category, count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date,
       any_value(ratings)[1] AS latest_month_rating, any_value(ratings)[2] AS previous_month_rating
FROM newest JOIN marts USING (product_id) LEFT JOIN recent USING (product_id)
WHERE scope = 'all'
GROUP BY product_id, product_category
UNION ALL
SELECT product_id, product_category, review_count, avg_rating, total_helpful_votes, last_review_date,
       latest_month_rating, previous_month_rating
FROM marts ANTI JOIN newest USING (product_id)
WHERE scope = 'old'
