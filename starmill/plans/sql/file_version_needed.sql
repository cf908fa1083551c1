-- uses: fingerprints
SELECT download_id, '/data/reviews/' || versioned_name AS file_path,
       NOT EXISTS (
           FROM file_ledger AS entry
           WHERE entry.file_hash = got.file_hash AND entry.file_path = '/data/reviews/' || versioned_name
       ) AS needed
FROM fingerprints AS got
