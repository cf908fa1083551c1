-- uses: named_reviewers
SELECT * FROM named_reviewers
