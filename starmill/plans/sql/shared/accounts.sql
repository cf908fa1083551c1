-- The figures of each reviewer id, whatever the name.
-- uses: reviews
SELECT reviewer_id, count(DISTINCT asin) AS unique_products_reviewed, count(*) AS total_reviews,
       avg(overall_rating) AS avg_rating, sum(helpful_vote)::BIGINT AS total_helpful_votes,
       avg(length(review_text)) AS avg_review_length,
       min(review_time) AS first_review_date, max(review_time) AS last_review_date,
       if(count(DISTINCT overall_rating) FILTER (helpful_vote IS NOT NULL) > 1
              AND count(DISTINCT helpful_vote) FILTER (overall_rating IS NOT NULL) > 1,
          round(corr(overall_rating, helpful_vote), 9) + 0.0, NULL) AS rating_helpfulness_correlation,
       median(helpful_vote::DOUBLE) AS median_helpful_votes,
       total_helpful_votes / total_reviews AS avg_helpful_votes_per_review,
       if(rating_helpfulness_correlation > 0.3, 'high_impact',
          if(rating_helpfulness_correlation > 0.1, 'medium_impact', 'low_impact')) AS reviewer_impact_category
FROM reviews
GROUP BY reviewer_id
