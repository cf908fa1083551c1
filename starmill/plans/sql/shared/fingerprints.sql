-- Each download with the hash and size of its content, and whether it is its version's first.
WITH contents AS (
    SELECT download_id, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content, count(*) AS lines
    FROM review_lines GROUP BY download_id
)
SELECT file_downloads.*, md5(coalesce(content, '')) AS file_hash, strlen(coalesce(content, '')) AS byte_count,
       coalesce(lines, 0) AS line_count, left(file_hash, 8) || '_' || file_name AS versioned_name,
       row_number() OVER (PARTITION BY file_name, file_hash ORDER BY download_time, download_id) = 1 AS is_first
FROM file_downloads LEFT JOIN contents USING (download_id)
