-- uses: typed_lines, clean_downloads
SELECT typed_lines.* EXCLUDE (line_text, reason), file_name AS _source_file
FROM typed_lines JOIN clean_downloads USING (download_id)
