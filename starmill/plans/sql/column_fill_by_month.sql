WITH cells AS (
    SELECT category, date_trunc('month', _loaded_at)::TIMESTAMP AS load_month, to_json(raw_reviews) AS content,
           unnest([
               'asin', 'parent_asin', 'reviewer_name', 'review_text', 'overall_rating', 'summary', 'review_time',
               'helpful_vote', 'verified_purchase'
           ]) AS column_name
    FROM raw_reviews
)
SELECT category, load_month, count(*) AS total_rows, column_name, count(content ->> column_name) AS filled_rows,
       filled_rows / total_rows AS fill_rate,
       fill_rate - lag(fill_rate) OVER (PARTITION BY category, column_name ORDER BY load_month) AS fill_rate_change
FROM cells
GROUP BY category, load_month, column_name
