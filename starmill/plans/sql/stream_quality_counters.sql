SELECT category, _loaded_at::DATE AS load_date, count(*) AS total_rows, count(*) - count(asin) AS missing_product,
       count(*) - count(overall_rating) AS missing_rating,
       count(*) FILTER (overall_rating NOT BETWEEN 1 AND 5) AS rating_out_of_range,
       count(*) FILTER (length(review_text) > 10000) AS text_too_long,
       count(*) FILTER (
           asin IS NULL OR coalesce(overall_rating, 0) NOT BETWEEN 1 AND 5 OR length(review_text) > 10000
       ) AS failing_rows
FROM raw_reviews
GROUP BY ALL
