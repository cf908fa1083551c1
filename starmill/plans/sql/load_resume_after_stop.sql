-- uses: pending_rows
WITH items AS (
    SELECT category, 'stored' AS kind FROM raw_reviews
    UNION ALL SELECT category, 'added' FROM pending_rows
    UNION ALL SELECT category, if(loaded_to_dw OR is_first, 'loaded', 'pending')
    FROM file_ledger JOIN file_categories USING (file_name)
    LEFT JOIN (SELECT file_name, file_hash, is_first FROM clean_downloads WHERE is_first) USING (file_name, file_hash)
)
SELECT category, count(*) FILTER (kind IN ('stored', 'added')) AS raw_rows,
       count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'loaded') AS versions_loaded,
       count(*) FILTER (kind = 'pending') AS versions_pending
FROM items
GROUP BY category
