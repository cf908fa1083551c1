-- Each month of loads, with the newest review time of all earlier months. The mark stays null if the
-- first month has no dated review, as nothing can then enter the mart.
-- uses: reviews
WITH months AS (
    SELECT date_trunc('month', _loaded_at)::TIMESTAMP AS run_month, max(review_time) AS newest
    FROM reviews GROUP BY ALL
)
SELECT run_month, row_number() OVER (ORDER BY run_month) = 1 AS is_first_run,
       if(first(newest) OVER (ORDER BY run_month) IS NULL, NULL,
          max(newest) OVER (ORDER BY run_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
FROM months
