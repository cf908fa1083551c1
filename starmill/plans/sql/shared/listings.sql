-- Each product as its latest load lists it.
SELECT DISTINCT ON (asin) asin AS product_id, parent_asin, category AS product_category, _loaded_at
FROM raw_reviews
ORDER BY asin, _loaded_at DESC, category, parent_asin NULLS LAST
