-- uses: file_categories
SELECT file_name, file_hash, file_path, category,
       row_number() OVER (ORDER BY download_time, file_name, file_hash) AS load_position
FROM file_ledger JOIN file_categories USING (file_name)
WHERE NOT loaded_to_dw
