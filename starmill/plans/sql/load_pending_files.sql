-- uses: pending_rows
SELECT category, review_id, asin, parent_asin, user_id, reviewer_name, review_text, overall_rating, summary,
       unix_review_time, review_time, helpful_vote, verified_purchase, images,
       TIMESTAMP '2024-07-01' AS _loaded_at, file_name AS _source_file
FROM pending_rows
