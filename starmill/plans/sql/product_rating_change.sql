-- uses: reviews, marts
SELECT product_id, latest_month, latest_month_rating, previous_month_rating,
       round(latest_month_rating - previous_month_rating, 9) + 0.0 AS rating_change
FROM marts JOIN (
    SELECT product_id, if(count(review_month) = count(*), max(review_month), NULL) AS latest_month
    FROM reviews GROUP BY product_id
) USING (product_id)
WHERE scope = 'all'
