-- uses: typed_lines, file_categories
WITH first_lines AS (
    SELECT DISTINCT ON (category, user_id, asin, unix_review_time)
           download_id, line_no, category, user_id, asin, unix_review_time, overall_rating, helpful_vote
    FROM typed_lines JOIN file_downloads USING (download_id) JOIN file_categories USING (file_name)
    WHERE reason IS NULL
    ORDER BY download_time, download_id, line_no
)
SELECT * FROM first_lines AS line
ANTI JOIN raw_reviews AS stored
  ON line.category = stored.category AND line.user_id = stored.user_id
 AND line.asin IS NOT DISTINCT FROM stored.asin AND line.unix_review_time IS NOT DISTINCT FROM stored.unix_review_time
