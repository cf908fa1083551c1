SELECT 'stg_' || category AS table_name, max(_loaded_at) AS last_loaded_at,
       date_sub('hour', last_loaded_at, TIMESTAMP '2024-07-01') AS hours_since_load
FROM raw_reviews
GROUP BY category
HAVING hours_since_load > 48
