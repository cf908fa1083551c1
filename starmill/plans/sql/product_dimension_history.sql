-- uses: reviews
WITH states AS (
    SELECT DISTINCT ON (product_id, _loaded_at) product_id, _loaded_at AS valid_from, category, parent_asin
    FROM reviews ORDER BY category, parent_asin NULLS LAST
), changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY product_id ORDER BY valid_from)
    QUALIFY category IS DISTINCT FROM lag(category) OVER in_time
         OR parent_asin IS DISTINCT FROM lag(parent_asin) OVER in_time
)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       category AS product_category, parent_asin
FROM changes
