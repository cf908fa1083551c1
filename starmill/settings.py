"""Business rules shared across the warehouse."""

# The product categories that are modelled. Files of other categories are loaded but not modelled.
CATEGORIES = ("subscription_boxes", "gift_cards", "digital_music")

# Flag columns added by each category's staging view, mapped to the keyword to match in the review text.
KEYWORD_FLAGS = {
    "gift_cards": {"mentions_redemption": "redeem"},
    "digital_music": {"mentions_streaming": "stream", "mentions_download": "download"},
}

# Valid rating range, in stars.
MIN_RATING = 1
MAX_RATING = 5

# Maximum plausible review length, in code points.
MAX_REVIEW_LENGTH = 10_000

# A product's statistics are considered reliable once its review count exceeds this threshold.
MIN_REVIEW_COUNT = 10

# A value is an outlier if it is more than this many standard deviations from the mean.
OUTLIER_Z_THRESHOLD = 3
