-- uses: clean_downloads
SELECT category,
       CASE
           WHEN (file_name, file_hash) IN (SELECT (file_name, file_hash) FROM clean_downloads) THEN 'ready'
           WHEN (file_name, file_hash) IN (SELECT (file_name, file_hash) FROM fingerprints) THEN 'rejected'
           ELSE 'no_download'
       END AS state,
       count(*) AS versions, min(download_time) AS waiting_since
FROM file_ledger JOIN file_categories USING (file_name)
WHERE NOT loaded_to_dw
GROUP BY category, state
