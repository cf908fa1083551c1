-- uses: reviews, marts
WITH categories AS (
    SELECT product_id, max(product_category) FILTER (scope = 'old') AS earlier,
           max(product_category) FILTER (scope = 'all') AS later
    FROM marts GROUP BY product_id
)
SELECT category AS source_category, review_id, product_id, if(is_old, 'update', 'insert') AS change_type,
       if(is_old, earlier, NULL) AS old_category, later AS product_category, review_month
FROM reviews JOIN categories USING (product_id)
WHERE NOT is_old OR earlier <> later
