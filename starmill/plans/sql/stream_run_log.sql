-- uses: run_counts
SELECT * FROM run_counts
