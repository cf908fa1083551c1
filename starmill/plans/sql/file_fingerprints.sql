-- uses: fingerprints
SELECT download_id, file_hash, byte_count, versioned_name FROM fingerprints
