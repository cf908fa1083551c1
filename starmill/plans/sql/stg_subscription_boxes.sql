-- uses: staged
SELECT * EXCLUDE (category) FROM staged WHERE category = 'subscription_boxes'
