-- The rows that loading the ledger's pending versions adds.
-- uses: new_user_lines
SELECT DISTINCT ON (category, review_id) line.*
FROM new_user_lines AS line JOIN file_ledger AS entry USING (file_name, file_hash)
WHERE is_first AND NOT loaded_to_dw
ORDER BY entry.download_time, file_name, file_hash, line_no
