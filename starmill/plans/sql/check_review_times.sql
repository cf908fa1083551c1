WITH reread AS (
    SELECT *, if(year(review_time) = 1970 AND unix_review_time BETWEEN 365 * 86400 AND epoch(_loaded_at),
                 try(epoch_ms(unix_review_time * 1000)), NULL) AS likely_time
    FROM raw_reviews
)
SELECT category, review_id, review_time,
       CASE
           WHEN likely_time IS NOT NULL THEN 'sent_in_seconds'
           WHEN review_time > _loaded_at THEN 'after_load'
           WHEN abs(unix_review_time // 1000) > 9223372036854 THEN 'out_of_range'
       END AS problem,
       likely_time
FROM reread
WHERE problem IS NOT NULL
