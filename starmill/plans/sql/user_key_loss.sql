WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY category, user_id ORDER BY _loaded_at, review_id) = 1 AS kept
    FROM raw_reviews
)
SELECT category, count(*) AS total_rows, count(*) FILTER (kept) AS kept_rows,
       count(DISTINCT asin) AS total_products, count(DISTINCT asin) FILTER (NOT survives) AS lost_products,
       avg(overall_rating) AS avg_rating, avg(overall_rating) FILTER (kept) AS kept_avg_rating
FROM (SELECT *, bool_or(kept) OVER (PARTITION BY category, asin) AS survives FROM marked)
GROUP BY category
