WITH ages AS (
    SELECT category, max(_loaded_at) AS last_loaded_at,
           epoch_us(TIMESTAMP '2024-07-01') - epoch_us(last_loaded_at) AS micros
    FROM (SELECT unnest(['subscription_boxes', 'gift_cards', 'digital_music']) AS category)
    LEFT JOIN raw_reviews USING (category)
    GROUP BY category
)
SELECT category, last_loaded_at, micros // 1000000 AS age_seconds,
       if(micros IS NULL OR micros > 2 * 86400000000, 'error', if(micros > 86400000000, 'warn', 'pass')) AS status
FROM ages
