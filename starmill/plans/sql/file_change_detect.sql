-- uses: fingerprints
SELECT download_id, file_hash,
       lag(file_hash) OVER (PARTITION BY got.source_url ORDER BY got.download_time, download_id) AS previous_hash,
       previous_hash IS DISTINCT FROM file_hash AS changed, loaded_to_dw IS NOT NULL AS known
FROM fingerprints AS got LEFT JOIN file_ledger USING (file_name, file_hash)
