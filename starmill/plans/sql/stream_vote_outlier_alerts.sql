-- Votes are counted from their product's median, which changes no score but keeps its digits.
-- uses: reviews
SELECT category, review_id, product_id, helpful_vote, count(*) OVER earlier AS history_count,
       (votes - avg(votes) OVER earlier) / nullif(stddev_samp(votes) OVER earlier, 0) AS z_score
FROM (SELECT *, helpful_vote - median(helpful_vote::DOUBLE) OVER (PARTITION BY product_id) AS votes FROM reviews)
WINDOW earlier AS (PARTITION BY product_id ORDER BY _loaded_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY history_count > 10 AND round(abs(z_score), 9) > 3
