"""The reviewer dimension, keyed by id and name, and the reviewer mart, whose metrics are computed per id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.classes import impact_class, reviewer_type
from starmill.functions.statistics import correlation, safe_divide
from starmill.functions.times import DAY, elapsed_units, timestamp_literal
from starmill.operators.keyed import aggregate_with_skew_handling
from starmill.operators.medians import exact_median, middle_value
from starmill.schemas import REVIEWER_KEY


def aggregate_reviewer_activity(
    reviews: DataFrame, products_reviewed: Column
) -> DataFrame:
    """Build the dimension without its run time, using the ``products_reviewed`` aggregate to count distinct products."""
    activity = reviews.groupBy(*REVIEWER_KEY).agg(
        products_reviewed.alias("products_reviewed"), *_activity_aggregations()
    )
    return activity.withColumns(
        {
            "reviewer_tenure_days": tenure_days(),
            "reviewer_type": reviewer_type(F.col("products_reviewed")),
        }
    )


def reviewer_dimension(reviews: DataFrame, run_time: datetime) -> DataFrame:
    """Compute activity, tenure and type per reviewer id and name. A null name forms its own group."""
    activity = aggregate_with_skew_handling(
        reviews, REVIEWER_KEY, _compute_activity_windowed, _compute_activity_skew_safe
    )
    return activity.withColumn("_loaded_at", timestamp_literal(run_time))


def tenure_days() -> Column:
    """Count the full 24-hour periods, not calendar days, between a reviewer's first and last review."""
    return elapsed_units(F.col("first_review_date"), F.col("last_review_date"), DAY)


def build_reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Build one profile row per reviewer id, across all of the reviewer's names.

    Distinct products are counted separately: in a single aggregation, every other partial aggregate
    would be shuffled once per reviewer-product pair.
    """
    by_reviewer = reviews.groupBy("reviewer_id")
    product_counts = by_reviewer.agg(
        F.count_distinct("product_id").alias("unique_products_reviewed")
    )
    return _with_impact(
        by_reviewer.agg(*_profile_aggregations()).join(product_counts, "reviewer_id")
    )


def build_reviewer_mart(reviews: DataFrame, dimension: DataFrame) -> DataFrame:
    """Enrich each reviewer ``dimension`` row with the metrics for its id. Only aggregated rows are joined."""
    profiles = aggregate_with_skew_handling(
        reviews,
        ["reviewer_id"],
        _compute_mart_metrics_windowed,
        _compute_mart_metrics_skew_safe,
    )
    return profiles.join(
        dimension.select(*REVIEWER_KEY, "reviewer_type"), "reviewer_id"
    ).select(
        *REVIEWER_KEY,
        "reviewer_type",
        "unique_products_reviewed",
        "total_reviews",
        "avg_rating",
        "total_helpful_votes",
        "avg_review_length",
        "first_review_date",
        "last_review_date",
        "rating_helpfulness_correlation",
        "median_helpful_votes",
        "avg_helpful_votes_per_review",
        "reviewer_impact_category",
    )


def _compute_activity_windowed(reviews: DataFrame) -> DataFrame:
    return aggregate_reviewer_activity(
        reviews.withColumn("_first", _is_first_row_per_product(REVIEWER_KEY)),
        F.count_if("_first"),
    )


def _compute_activity_skew_safe(reviews: DataFrame) -> DataFrame:
    return aggregate_reviewer_activity(reviews, F.count_distinct("product_id"))


def _compute_mart_metrics_windowed(reviews: DataFrame) -> DataFrame:
    window_columns = {
        "_first": _is_first_row_per_product(["reviewer_id"]),
        "_middle": middle_value(["reviewer_id"], "helpful_vote"),
    }
    extra_aggs = [
        F.count_if("_first").alias("unique_products_reviewed"),
        F.avg("_middle").alias("median_helpful_votes"),
    ]
    return _with_impact(
        reviews.withColumns(window_columns)
        .groupBy("reviewer_id")
        .agg(*_profile_aggregations(), *extra_aggs)
    )


def _compute_mart_metrics_skew_safe(reviews: DataFrame) -> DataFrame:
    medians = exact_median(
        reviews, ["reviewer_id"], "helpful_vote", "median_helpful_votes"
    )
    return build_reviewer_profiles(reviews).join(medians, "reviewer_id", "left")


def _is_first_row_per_product(key: Sequence[str]) -> Column:
    """Flag one row per product in each ``key`` window. Null product ids sort first, so they are never flagged."""
    previous_product = F.lag("product_id").over(
        Window.partitionBy(*key).orderBy(F.asc_nulls_first("product_id"))
    )
    return ~F.col("product_id").eqNullSafe(previous_product)


def _with_impact(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {
            "avg_helpful_votes_per_review": safe_divide(
                F.col("total_helpful_votes"), F.col("total_reviews")
            ),
            "reviewer_impact_category": impact_class(
                F.col("rating_helpfulness_correlation")
            ),
        }
    )


def _profile_aggregations() -> list[Column]:
    return [
        F.count("*").alias("total_reviews"),
        F.avg("review_length").alias("avg_review_length"),
        F.sum("overall_rating").alias("rating_sum"),
        F.count("overall_rating").alias("rating_count"),
        correlation(F.col("overall_rating"), F.col("helpful_vote")).alias(
            "rating_helpfulness_correlation"
        ),
        *_activity_aggregations(),
    ]


def _activity_aggregations() -> list[Column]:
    return [
        F.avg("overall_rating").alias("avg_rating"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.min("review_time").alias("first_review_date"),
        F.max("review_time").alias("last_review_date"),
    ]
