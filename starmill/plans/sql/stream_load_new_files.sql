-- uses: new_user_lines
SELECT DISTINCT ON (category, review_id)
       category, review_id, download_id, line_no, asin, overall_rating, helpful_vote, review_time
FROM new_user_lines
ORDER BY download_time, download_id, line_no
