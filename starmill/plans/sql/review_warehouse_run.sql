-- uses: ingested_rows
SELECT asin AS product_id, first(category ORDER BY _loaded_at DESC, category) AS product_category,
       count(*) AS review_count, avg(overall_rating) AS avg_rating,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, max(review_time) AS last_review_date
FROM (FROM raw_reviews UNION ALL BY NAME SELECT *, TIMESTAMP '2024-07-01' AS _loaded_at FROM ingested_rows)
WHERE asin IS NOT NULL AND category IN ('subscription_boxes', 'gift_cards', 'digital_music')
GROUP BY asin
