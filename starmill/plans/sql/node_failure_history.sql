WITH verdicts AS (
    SELECT target_name, resource_type, node_name, run_id, started_at,
           bool_or(node_status = if(resource_type = 'model', 'error', 'fail')) IS TRUE AS failed
    FROM node_results JOIN job_runs USING (run_id)
    WHERE resource_type IN ('model', 'test')
    GROUP BY ALL
)
SELECT target_name, resource_type, node_name, count(*) AS run_count, count(*) FILTER (failed) AS failed_runs,
       max(started_at) FILTER (failed) AS last_failed_at,
       length(list_max(string_split(string_agg(if(failed, 'x', ' '), '' ORDER BY started_at, run_id), ' ')))
           AS longest_streak
FROM verdicts
GROUP BY ALL
