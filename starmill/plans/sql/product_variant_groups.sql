WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([asin, parent_asin]) AS here, unnest([parent_asin, asin]) AS there
    FROM raw_reviews WHERE asin <> parent_asin
), reached(product_id, node) AS (
    SELECT DISTINCT asin, asin FROM raw_reviews WHERE asin IS NOT NULL
    UNION
    SELECT product_id, there FROM reached JOIN links ON node = here
)
SELECT product_id, min(node) AS group_id, count(*) AS group_size
FROM reached SEMI JOIN raw_reviews ON node = asin
GROUP BY product_id
