-- uses: reviews, listings
SELECT product_id, count(DISTINCT category) AS category_count, product_category, count(*) AS review_count,
       count(*) FILTER (category <> product_category) AS reassigned_reviews
FROM reviews JOIN listings USING (product_id)
GROUP BY product_id, product_category
HAVING category_count > 1
