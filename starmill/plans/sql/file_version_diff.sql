-- uses: typed_lines
WITH pairs AS (
    SELECT download_id,
           lag(download_id) OVER (PARTITION BY source_url ORDER BY download_time, download_id) AS previous_download_id
    FROM file_downloads QUALIFY previous_download_id IS NOT NULL
), entries AS (
    SELECT DISTINCT ON (download_id, user_id, asin, unix_review_time)
           download_id AS fetched, json_array(user_id, asin, unix_review_time) AS review,
           json_array(overall_rating, summary, review_text, helpful_vote) AS content
    FROM typed_lines WHERE reason IS NULL ORDER BY line_no
), compared AS (
    SELECT download_id, later.content AS new_content, earlier.content AS old_content
    FROM (FROM pairs JOIN entries ON fetched = download_id) AS later
    FULL JOIN (FROM pairs JOIN entries ON fetched = previous_download_id) AS earlier USING (download_id, review)
)
SELECT download_id, previous_download_id,
       count(new_content) FILTER (old_content IS NULL) AS added,
       count(old_content) FILTER (new_content IS NULL) AS removed,
       count(*) FILTER (new_content <> old_content) AS edited, count(*) FILTER (new_content = old_content) AS unchanged
FROM pairs LEFT JOIN compared USING (download_id)
GROUP BY ALL
