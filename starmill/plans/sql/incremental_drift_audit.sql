-- uses: reviews
WITH placed AS (
    SELECT *, max(review_time) OVER (PARTITION BY product_id) AS newest,
           (newest >= max(review_time) FILTER (is_old) OVER ()) IS TRUE AS touched
    FROM reviews
)
SELECT product_id, count(*) FILTER (if(touched, review_time = newest, is_old)) AS mart_count,
       count(*) AS full_count, if(touched, 'truncated', if(mart_count = 0, 'missing', 'stale')) AS cause
FROM placed
GROUP BY product_id, touched
HAVING mart_count <> full_count
