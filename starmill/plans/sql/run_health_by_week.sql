SELECT target_name, date_trunc('week', run_timestamp)::DATE AS week_start, count(*) AS run_count,
       count(*) FILTER (run_status = 'error') AS failed_runs, sum(models_errored)::BIGINT AS models_errored,
       sum(tests_failed) / nullif(sum(tests_run), 0) AS test_failure_rate
FROM run_log
GROUP BY ALL
