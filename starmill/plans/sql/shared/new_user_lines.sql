-- The lines of clean downloads whose user has no review in the category yet.
-- uses: clean_downloads
SELECT * FROM (SELECT *, user_id AS review_id FROM clean_downloads JOIN typed_lines USING (download_id))
ANTI JOIN raw_reviews USING (category, review_id)
