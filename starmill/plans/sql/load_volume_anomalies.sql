WITH calendar AS (
    SELECT category, unnest(generate_series(min(_loaded_at)::DATE, max(_loaded_at)::DATE, INTERVAL 1 DAY))::DATE
               AS load_date
    FROM raw_reviews GROUP BY category
), days AS (
    SELECT calendar.*, count(review_id) AS rows_loaded
    FROM calendar LEFT JOIN raw_reviews ON calendar.category = raw_reviews.category AND _loaded_at::DATE = load_date
    GROUP BY ALL
), baselines AS (
    SELECT today.category, today.load_date, avg(earlier.rows_loaded) AS baseline_mean,
           stddev_samp(earlier.rows_loaded) AS baseline_stddev
    FROM days AS today JOIN days AS earlier
      ON today.category = earlier.category AND today.load_date - earlier.load_date BETWEEN 1 AND 14
    GROUP BY ALL HAVING count(*) = 14
)
SELECT *, (baseline_stddev > 0 AND round(abs(rows_loaded - baseline_mean) / baseline_stddev, 9) > 3) IS TRUE
           AS is_anomaly
FROM days LEFT JOIN baselines USING (category, load_date)
