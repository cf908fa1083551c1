-- uses: named_reviewers
SELECT *, TIMESTAMP '2024-07-01' AS _loaded_at FROM named_reviewers
