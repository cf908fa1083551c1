-- uses: reviews
SELECT review_id, count(*) AS row_count FROM reviews GROUP BY review_id HAVING count(review_id) > 1
