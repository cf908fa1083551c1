-- uses: reviews
WITH marked AS (
    SELECT *, _loaded_at::DATE AS load_date,
           max(review_time) OVER (ORDER BY _loaded_at::DATE RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS high_water_mark
    FROM reviews
)
SELECT load_date, high_water_mark, count(*) AS review_count,
       count(*) FILTER (review_time < high_water_mark) AS late_reviews,
       count(*) - count(review_time) AS undated_reviews,
       count(DISTINCT asin) FILTER (review_time < high_water_mark) AS late_products
FROM marked
GROUP BY ALL
