-- uses: staged
SELECT * EXCLUDE (category),
       coalesce(strpos(lower(review_text), 'stream') > 0, false) AS mentions_streaming,
       coalesce(strpos(lower(review_text), 'download') > 0, false) AS mentions_download
FROM staged
WHERE category = 'digital_music'
