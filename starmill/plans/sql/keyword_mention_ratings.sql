SELECT flag, coalesce(strpos(lower(review_text), keyword) > 0, false) AS mentioned, count(*) AS review_count,
       avg(overall_rating) AS avg_rating, count(*) FILTER (overall_rating <= 2) / count(*) AS negative_review_ratio
FROM raw_reviews JOIN (
    VALUES ('gift_cards', 'mentions_redemption', 'redeem'),
           ('digital_music', 'mentions_streaming', 'stream'),
           ('digital_music', 'mentions_download', 'download')
) AS flags(category, flag, keyword) USING (category)
GROUP BY ALL
