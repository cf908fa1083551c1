-- The modelled reviews after one run on each feed of downloads.
-- uses: backlog, new_user_lines
WITH added AS (
    SELECT DISTINCT ON (category, review_id) line.*, download_id & 1 = 1 AS is_later,
           if(is_later, TIMESTAMP '2024-08-01', TIMESTAMP '2024-07-01') AS _loaded_at
    FROM new_user_lines AS line JOIN backlog USING (download_id)
    ORDER BY is_later, load_position, line_no
)
SELECT asin AS product_id, category, overall_rating, helpful_vote, review_time, _loaded_at, is_later,
       date_trunc('month', review_time) AS review_month
FROM (SELECT *, false AS is_later FROM raw_reviews UNION ALL BY NAME FROM added)
WHERE asin IS NOT NULL AND category IN ('subscription_boxes', 'gift_cards', 'digital_music')
