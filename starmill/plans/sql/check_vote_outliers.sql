-- uses: vote_outliers
SELECT * FROM vote_outliers
