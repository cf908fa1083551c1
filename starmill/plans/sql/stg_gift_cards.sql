-- uses: staged
SELECT * EXCLUDE (category), coalesce(strpos(lower(review_text), 'redeem') > 0, false) AS mentions_redemption
FROM staged
WHERE category = 'gift_cards'
