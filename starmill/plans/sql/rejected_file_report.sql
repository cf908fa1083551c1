-- uses: typed_lines
SELECT DISTINCT ON (download_id)
       download_id, file_name, source_url, count(*) OVER (PARTITION BY download_id) AS bad_lines,
       line_no AS first_bad_line, reason
FROM typed_lines JOIN file_downloads USING (download_id)
WHERE reason IS NOT NULL
ORDER BY line_no
