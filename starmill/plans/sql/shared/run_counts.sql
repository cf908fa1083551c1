-- The counters of each run that has results.
SELECT run_id,
       count(*) FILTER (outcome = 'model success')::INT AS models_run,
       count(*) FILTER (outcome = 'model skipped')::INT AS models_skipped,
       count(*) FILTER (outcome = 'model error')::INT AS models_errored,
       count(*) FILTER (outcome IN ('test pass', 'test fail'))::INT AS tests_run,
       count(*) FILTER (outcome = 'test fail')::INT AS tests_failed,
       if(models_errored + tests_failed > 0, 'error', 'success') AS run_status
FROM (SELECT run_id, resource_type || ' ' || node_status AS outcome FROM node_results)
GROUP BY run_id
