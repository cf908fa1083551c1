-- uses: named_reviewers, accounts
SELECT reviewer_id, reviewer_name, reviewer_type, accounts.* EXCLUDE (reviewer_id)
FROM named_reviewers JOIN accounts USING (reviewer_id)
