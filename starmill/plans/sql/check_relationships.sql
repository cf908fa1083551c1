SELECT child, orphan_value, count(*) AS row_count
FROM (
    SELECT 'raw_reviews.parent_asin' AS child, variant.parent_asin AS orphan_value
    FROM raw_reviews AS variant ANTI JOIN raw_reviews AS parent ON variant.parent_asin = parent.asin
    UNION ALL
    SELECT 'review_lines.download_id', download_id::VARCHAR
    FROM review_lines ANTI JOIN file_downloads USING (download_id)
    UNION ALL
    SELECT 'node_results.run_id', run_id FROM node_results ANTI JOIN job_runs USING (run_id)
)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
