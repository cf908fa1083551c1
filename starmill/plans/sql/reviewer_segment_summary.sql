-- uses: reviews, accounts
SELECT if(unique_products_reviewed > 10, 'power_reviewer',
          if(unique_products_reviewed > 3, 'active_reviewer', 'casual_reviewer')) AS reviewer_type,
       reviewer_impact_category, count(DISTINCT reviewer_id) AS reviewer_count, count(*) AS review_count,
       sum(helpful_vote)::BIGINT AS total_helpful_votes, avg(overall_rating) AS avg_rating
FROM reviews JOIN accounts USING (reviewer_id)
GROUP BY ALL
