-- The downloads without a bad line, each with its category.
-- uses: fingerprints, typed_lines, file_categories
SELECT * FROM fingerprints JOIN file_categories USING (file_name)
WHERE download_id NOT IN (SELECT download_id FROM typed_lines WHERE reason IS NOT NULL)
