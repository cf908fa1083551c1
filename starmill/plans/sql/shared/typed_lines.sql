-- Each line as a typed review, with the reason why it is bad, if it is.
-- uses: json_lines
SELECT download_id, line_no, line_text,
       doc ->> 'asin' AS asin, doc ->> 'parent_asin' AS parent_asin, doc ->> 'user_id' AS user_id,
       doc ->> 'reviewer_name' AS reviewer_name, doc ->> 'text' AS review_text,
       try_cast(doc ->> 'rating' AS DOUBLE) AS overall_rating, doc ->> 'title' AS summary,
       try_cast(doc ->> 'timestamp' AS BIGINT) AS unix_review_time,
       try(epoch_ms(unix_review_time // 1000 * 1000)) AS review_time,
       if(json_exists(doc, 'helpful_vote'), try_cast(doc ->> 'helpful_vote' AS INT), 0) AS helpful_vote,
       if(json_exists(doc, 'verified_purchase'), try_cast(doc ->> 'verified_purchase' AS BOOLEAN), false)
           AS verified_purchase,
       if(json_exists(doc, 'images'), coalesce(json_normalize(doc -> 'images')::VARCHAR, 'null'), '[]') AS images,
       CASE
           WHEN doc IS NULL THEN 'malformed'
           WHEN user_id IS NULL THEN 'no_user_id'
           WHEN json_type(doc, 'rating') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               OR json_type(doc, 'timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               OR json_type(doc, 'helpful_vote') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
               OR try_cast(doc ->> 'timestamp' AS DOUBLE) % 1 <> 0
               OR try_cast(doc ->> 'helpful_vote' AS DOUBLE) % 1 <> 0
               OR json_type(doc, 'verified_purchase') NOT IN ('NULL', 'BOOLEAN')
               OR (json_type(doc, 'timestamp') <> 'NULL' AND unix_review_time IS NULL)
               OR (json_type(doc, 'helpful_vote') <> 'NULL' AND helpful_vote IS NULL) THEN 'wrong_type'
       END AS reason
FROM json_lines
