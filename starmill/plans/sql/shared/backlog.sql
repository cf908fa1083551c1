-- The versions that are pending once both feeds are recorded, each with its first download if it has any.
-- uses: file_downloads, review_lines, fingerprints
WITH fetched AS (
    SELECT DISTINCT ON (file_name, file_hash) * FROM fingerprints
    ORDER BY file_name, file_hash, download_id & 1, download_time, download_id
)
SELECT file_name, file_hash, download_id,
       row_number() OVER (ORDER BY coalesce(entry.download_time, fetched.download_time), file_name, file_hash)
           AS load_position
FROM fetched FULL JOIN file_ledger AS entry USING (file_name, file_hash)
WHERE loaded_to_dw IS NOT TRUE
