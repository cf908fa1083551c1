-- uses: backlog, new_user_lines
WITH added AS (
    SELECT DISTINCT ON (category, review_id) load_position FROM new_user_lines JOIN backlog USING (download_id)
    ORDER BY load_position, line_no
)
SELECT file_name, file_hash, category, load_position,
       CASE
           WHEN download_id IS NULL THEN 'no_download'
           WHEN download_id NOT IN (SELECT download_id FROM clean_downloads) THEN 'rejected'
           ELSE 'loaded'
       END AS outcome,
       (SELECT count(*) FROM added WHERE added.load_position = backlog.load_position) AS rows_added
FROM backlog JOIN file_categories USING (file_name)
