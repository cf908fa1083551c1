-- The ledger once every downloaded version is recorded.
-- uses: fingerprints
SELECT * FROM file_ledger
UNION ALL
SELECT file_name, file_hash, '/data/reviews/' || versioned_name, download_time, false, source_url
FROM fingerprints ANTI JOIN file_ledger USING (file_name, file_hash)
WHERE is_first
