"""Single-pass estimates from mergeable sketches, with bounded memory per group and documented error bounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2**14 registers has a standard error of about 0.8%.
REGISTER_BITS = 14

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000

# A KLL sketch of this size has a normalised rank error below 0.1%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192

# With this many counters, a frequent item's count error is less than 0.03% of the total row count.
MAX_TRACKED_ITEMS = 10_000

# Partial sketches are first merged into this many groups, so that no single task merges them all.
MERGE_GROUPS = 256


def build_monthly_reach_sketches(reviews: DataFrame) -> DataFrame:
    """Return review counts and HyperLogLog sketches of reviewers and products per category and month."""
    partial = reviews.groupBy("category", "review_month", _merge_group()).agg(
        F.count("*").alias("reviews"),
        # Ids are hashed first because the sketch would skip an empty string.
        F.hll_sketch_agg(F.xxhash64("reviewer_id"), REGISTER_BITS).alias("reviewers"),
        F.hll_sketch_agg(F.xxhash64("product_id"), REGISTER_BITS).alias("products"),
    )
    return partial.groupBy("category", "review_month").agg(
        F.sum("reviews").alias("review_count"),
        F.hll_union_agg("reviewers").alias("reviewer_sketch"),
        F.hll_union_agg("products").alias("product_sketch"),
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers and products by month, year and ``all`` from ``build_monthly_reach_sketches``."""
    date_str = F.col("review_month").cast("string")
    periods = F.array_compact(
        F.array(
            F.substring_index(date_str, "-", 2),
            F.substring_index(date_str, "-", 1),
            F.lit("all"),
        )
    )
    return (
        monthly_sketches.withColumn("period_label", F.explode(periods))
        .groupBy("category", "period_label")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.hll_sketch_estimate(F.hll_union_agg("reviewer_sketch")).alias(
                "reviewer_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias(
                "product_estimate"
            ),
        )
    )


def estimate_median_votes(reviews: DataFrame) -> DataFrame:
    """Estimate each reviewer's median helpful votes, with a rank error of at most 0.1%."""
    return reviews.groupBy("reviewer_id").agg(
        F.count("helpful_vote").alias("vote_count"),
        F.percentile_approx("helpful_vote", 0.5, MEDIAN_ACCURACY)
        .cast("double")
        .alias("median_helpful_votes"),
    )


def estimate_quantiles(
    df: DataFrame, group_col: str, metrics: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group for each integer column in ``metrics`` that has non-null values."""
    values = df.unpivot(group_col, list(metrics), "metric", "value").filter(
        F.col("value").isNotNull()
    )
    partial = values.groupBy(group_col, "metric", _merge_group()).agg(
        F.count("*").alias("values"),
        F.kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial.groupBy(group_col, "metric").agg(
        F.sum("values").alias("value_count"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    exploded = merged.select(
        "*",
        F.inline(F.arrays_zip(F.lit(list(percentiles)), estimates)).alias(
            "pct", "estimate"
        ),
    )
    return exploded.select(
        group_col, "metric", "pct", "value_count", F.col("estimate").cast("double")
    )


def find_frequent_products(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products with at least ``min_share`` of all reviews. May include some just below the threshold.

    The frequent-items sketch never underestimates, so there are no false negatives.
    """
    num_candidates = math.ceil(2 / min_share)
    sketch_capacity = max(MAX_TRACKED_ITEMS, 10 * num_candidates)
    partial = reviews.groupBy(_merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {sketch_capacity})").alias(
            "sketch"
        ),
        F.count("*").alias("reviews"),
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged = partial.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_capacity}), {num_candidates})"
        ).alias("top"),
        F.sum("reviews").alias("total_reviews"),
    )
    estimates = merged.select(
        F.inline("top").alias("product_id", "estimated_reviews"), "total_reviews"
    )
    return estimates.filter(
        F.col("estimated_reviews") / F.col("total_reviews") >= min_share
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
