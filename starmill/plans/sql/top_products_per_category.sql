-- uses: marts
SELECT product_category,
       row_number() OVER (
           PARTITION BY product_category ORDER BY round(avg_rating, 9) DESC, review_count DESC, product_id
       )::INT AS product_rank,
       product_id, review_count, avg_rating
FROM marts
WHERE scope = 'all' AND review_count > 10 AND avg_rating IS NOT NULL
QUALIFY product_rank <= 10
