-- uses: run_counts
SELECT * FROM run_log ANTI JOIN job_runs USING (run_id)
UNION ALL
SELECT run_id, date_trunc('second', started_at), target_name, target_schema, coalesce(run_status, 'success'),
       coalesce(models_run, 0), coalesce(models_skipped, 0), coalesce(models_errored, 0), coalesce(tests_run, 0),
       coalesce(tests_failed, 0), invocation_args
FROM job_runs LEFT JOIN run_counts USING (run_id)
