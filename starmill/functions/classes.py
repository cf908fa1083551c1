"""Rule-based classification of reviews and reviewers. Null inputs get the default (``otherwise``) class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENTS = ("positive", "neutral", "negative")
IMPACT_CLASSES = ("high_impact", "medium_impact", "low_impact")

# Thresholds: star rating for sentiment, distinct products for reviewer type, correlation for impact.
POSITIVE_MIN_RATING = 4
NEGATIVE_MAX_RATING = 2
POWER_REVIEWER_THRESHOLD = 10
ACTIVE_REVIEWER_THRESHOLD = 3
HIGH_IMPACT_THRESHOLD = 0.3
MEDIUM_IMPACT_THRESHOLD = 0.1


def sentiment(rating: Column) -> Column:
    """Classify a star rating as positive, negative or neutral."""
    return (
        F.when(rating >= POSITIVE_MIN_RATING, "positive")
        .when(rating <= NEGATIVE_MAX_RATING, "negative")
        .otherwise("neutral")
    )


def reviewer_type(products_reviewed: Column) -> Column:
    """Classify a reviewer as power, active or casual by the number of distinct products reviewed."""
    return (
        F.when(products_reviewed > POWER_REVIEWER_THRESHOLD, "power_reviewer")
        .when(products_reviewed > ACTIVE_REVIEWER_THRESHOLD, "active_reviewer")
        .otherwise("casual_reviewer")
    )


def impact_class(correlation: Column) -> Column:
    """Classify impact as high, medium or low by the correlation between a user's helpful votes and ratings."""
    return (
        F.when(correlation > HIGH_IMPACT_THRESHOLD, "high_impact")
        .when(correlation > MEDIUM_IMPACT_THRESHOLD, "medium_impact")
        .otherwise("low_impact")
    )
