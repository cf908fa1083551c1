WITH listed AS (
    SELECT category, review_id, asin, json_extract(doc, '$[*]') AS elements
    FROM (SELECT *, if(json_valid(images), images, NULL)::JSON AS doc FROM raw_reviews)
    WHERE json_type(doc) = 'ARRAY'
)
SELECT category, review_id, image_no::INT AS image_no, asin, image ->> 'small_image_url' AS small_image_url,
       image ->> 'large_image_url' AS large_image_url, image ->> 'attachment_type' AS attachment_type
FROM (SELECT *, unnest(elements) AS image, generate_subscripts(elements, 1) AS image_no FROM listed)
