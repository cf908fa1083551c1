SELECT column_name, bad_value, count(*) AS row_count
FROM (
    SELECT 'category' AS column_name, category AS bad_value FROM raw_reviews
    WHERE category NOT IN ('subscription_boxes', 'gift_cards', 'digital_music')
    UNION ALL SELECT 'resource_type', resource_type FROM node_results WHERE resource_type NOT IN ('model', 'test')
    UNION ALL SELECT 'node_status', node_status FROM node_results
    WHERE node_status NOT IN ('success', 'error', 'skipped', 'pass', 'fail', 'warn')
)
GROUP BY ALL
