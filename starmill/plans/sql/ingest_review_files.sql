-- uses: ingested_rows
SELECT download_id, file_hash, category, line_count,
       CASE
           WHEN NOT is_first THEN 'repeat'
           WHEN loaded_to_dw THEN 'already_loaded'
           WHEN download_id NOT IN (SELECT download_id FROM clean_downloads) THEN 'rejected'
           ELSE 'loaded'
       END AS outcome,
       (SELECT count(*) FROM ingested_rows AS added WHERE added.download_id = got.download_id) AS rows_added
FROM fingerprints AS got JOIN file_categories USING (file_name) LEFT JOIN file_ledger USING (file_name, file_hash)
