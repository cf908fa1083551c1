SELECT 'stg_' || category AS table_name, count(*) AS total_rows, count(review_id) AS review_id_count,
       count(asin) AS product_id_count, count(user_id) AS reviewer_id_count, count(overall_rating) AS rating_count,
       avg((review_id IS NOT NULL)::INT) * 100 AS review_id_completeness,
       avg((asin IS NOT NULL)::INT) * 100 AS product_id_completeness,
       avg((user_id IS NOT NULL)::INT) * 100 AS reviewer_id_completeness,
       avg((overall_rating IS NOT NULL)::INT) * 100 AS rating_completeness
FROM raw_reviews
GROUP BY category
HAVING least(review_id_count, product_id_count, reviewer_id_count, rating_count) < total_rows
