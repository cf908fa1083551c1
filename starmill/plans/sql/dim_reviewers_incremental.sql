-- uses: reviews, named_reviewers
WITH touched AS (
    SELECT reviewer_id AS id, reviewer_name AS name, count(DISTINCT asin) FILTER (is_old) AS earlier
    FROM reviews GROUP BY ALL HAVING NOT bool_and(is_old)
)
SELECT reviewer_id, reviewer_name, products_reviewed, avg_rating, total_helpful_votes, reviewer_type,
       CASE WHEN earlier > 10 THEN 'power_reviewer' WHEN earlier > 3 THEN 'active_reviewer'
            WHEN earlier > 0 THEN 'casual_reviewer' END AS previous_type
FROM named_reviewers JOIN touched ON reviewer_id = id AND reviewer_name IS NOT DISTINCT FROM name
