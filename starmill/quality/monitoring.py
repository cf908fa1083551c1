"""Load monitoring: volume, late arrivals, content quality and data loss from the deduplication key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.statistics import is_outlier, safe_divide, z_score
from starmill.functions.times import EPOCH, from_epoch_millis, month_start
from starmill.operators.keyed import deduplicate
from starmill.quality.checks import is_out_of_range
from starmill.settings import (
    MAX_RATING,
    MAX_REVIEW_LENGTH,
    MIN_RATING,
    OUTLIER_Z_THRESHOLD,
)
from starmill.sources.review_json import has_unstorable_time

BASELINE_DAYS = 14


def count_row_check_failures(staged: DataFrame) -> DataFrame:
    """Count the rows failing each row-level check per category and load date. ``staged`` may be a stream."""
    failure_conditions = {
        "missing_product": F.col("product_id").isNull(),
        "missing_rating": F.col("overall_rating").isNull(),
        "rating_out_of_range": is_out_of_range(
            "overall_rating", MIN_RATING, MAX_RATING
        ),
        "text_too_long": F.col("review_length") > MAX_REVIEW_LENGTH,
    }
    flagged = staged.withColumns(failure_conditions)
    return flagged.groupBy("category", _load_date()).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(name).alias(name) for name in failure_conditions),
        F.count_if(F.greatest(*failure_conditions)).alias("failing_rows"),
    )


def detect_volume_anomalies(
    df: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Flag anomalous daily row counts per category against a rolling baseline, filling date gaps with zero."""
    loads = df.groupBy("category", _load_date()).agg(F.count("*").alias("rows_loaded"))
    date_window = Window.partitionBy("category").orderBy("load_date")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("load_date").over(date_window), 1), "load_date"
    )
    daily_counts = (
        loads.withColumn("days", F.sequence("load_date", gap_end_date))
        .select(
            "category",
            "rows_loaded",
            F.posexplode("days").alias("days_since", "load_date"),
        )
        .withColumn(
            "rows_loaded",
            F.when(F.col("days_since") == 0, F.col("rows_loaded")).otherwise(0),
        )
    )
    baseline_window = date_window.rowsBetween(-baseline_days, -1)
    has_baseline = F.count("*").over(baseline_window) == baseline_days
    counts_with_baseline = daily_counts.select(
        "category",
        "load_date",
        "rows_loaded",
        F.when(has_baseline, F.avg("rows_loaded").over(baseline_window)).alias(
            "baseline_mean"
        ),
        F.when(has_baseline, F.stddev_samp("rows_loaded").over(baseline_window)).alias(
            "baseline_stddev"
        ),
    )
    score = z_score(
        F.col("rows_loaded"), F.col("baseline_mean"), F.col("baseline_stddev")
    )
    return counts_with_baseline.withColumn(
        "is_anomaly", F.coalesce(is_outlier(score, z_threshold), F.lit(False))
    )


def count_late_arrivals(reviews: DataFrame) -> DataFrame:
    """Count reviews per load date that are older than the latest review loaded on any earlier date.

    There is one high-water mark per calendar day regardless of data volume, which keeps both the
    unpartitioned window and the broadcast small.
    """
    dated_reviews = reviews.select(_load_date(), "product_id", "review_time")
    prior_days_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        dated_reviews.groupBy("load_date")
        .agg(F.max("review_time").alias("newest"))
        .select(
            "load_date",
            F.max("newest").over(prior_days_window).alias("high_water_mark"),
        )
    )
    is_late = F.col("review_time") < F.col("high_water_mark")
    return (
        dated_reviews.join(F.broadcast(high_water_marks), "load_date")
        .groupBy("load_date", "high_water_mark")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(is_late).alias("late_reviews"),
            F.count_if(F.col("review_time").isNull()).alias("undated_reviews"),
            F.count_distinct(F.when(is_late, F.col("product_id"))).alias(
                "late_products"
            ),
        )
    )


def measure_user_deduplication_loss(staged: DataFrame) -> DataFrame:
    """Measure how keeping only each user's first review affects rows, products and average rating per category."""

    def summarize_by_category(df: DataFrame, *column_names: str) -> DataFrame:
        aggregates = (
            F.count("*"),
            F.count_distinct("product_id"),
            F.avg("overall_rating"),
        )
        return df.groupBy("category").agg(*aggregates).toDF("category", *column_names)

    first_reviews = deduplicate(
        staged, ["category", "reviewer_id"], ["_loaded_at", "review_id"]
    )
    total_stats = summarize_by_category(
        staged, "total_rows", "total_products", "avg_rating"
    )
    deduplicated_stats = summarize_by_category(
        first_reviews, "kept_rows", "kept_products", "kept_avg_rating"
    )
    lost_products = (F.col("total_products") - F.col("kept_products")).alias(
        "lost_products"
    )
    return total_stats.join(deduplicated_stats, "category").select(
        "category",
        "total_rows",
        "kept_rows",
        "total_products",
        lost_products,
        "avg_rating",
        "kept_avg_rating",
    )


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return duplicate reviews, which are counted more than once in every mart.

    Duplicates share the same reviewer, product and review time. Rows with a null review time are ignored.
    """
    review_counts = (
        reviews.filter(F.col("review_time").isNotNull())
        .groupBy("reviewer_id", "product_id", "review_time")
        .agg(
            F.count("*").alias("copies"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )
    return review_counts.filter(F.col("copies") > 1)


def find_implausible_timestamps(raw: DataFrame) -> DataFrame:
    """Return raw rows with an implausible review time, with the reason in ``problem``.

    ``sent_in_seconds``: the time is in 1970, but parsing it as epoch seconds gives a ``likely_time``
    after 1970 and no later than the load.
    ``after_load``: the time is later than the load. One such row advances the mart's high-water
    mark, so on-time reviews trigger no refresh until that time has passed.
    ``out_of_range``: the source value does not fit in a timestamp, so the review time is null.
    """
    review_time = F.col("review_time")
    epoch_value = F.col("unix_review_time")
    corrected_time = from_epoch_millis(F.try_multiply(epoch_value, F.lit(1000)))
    is_epoch_seconds = (
        (F.year(review_time) == EPOCH.year)
        & (F.year(corrected_time) > EPOCH.year)
        & (corrected_time <= F.col("_loaded_at"))
    )
    problem = (
        F.when(is_epoch_seconds, "sent_in_seconds")
        .when(review_time > F.col("_loaded_at"), "after_load")
        .when(has_unstorable_time(), "out_of_range")
    )
    return raw.filter(problem.isNotNull()).select(
        "category",
        "review_id",
        review_time,
        problem.alias("problem"),
        F.when(is_epoch_seconds, corrected_time).alias("likely_time"),
    )


def compute_fill_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null rate per category and load month, and its change from the prior load month.

    A feed that silently stops sending a field passes every key check, but shows up here as a drop.
    """
    counts = df.groupBy(
        "category", month_start(F.col("_loaded_at")).alias("load_month")
    ).agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(name) for name in columns),
    )
    unpivoted = counts.unpivot(
        ["category", "load_month", "total_rows"],
        list(columns),
        "column_name",
        "filled_rows",
    )
    fill_rate = safe_divide(F.col("filled_rows"), F.col("total_rows"))
    month_window = Window.partitionBy("category", "column_name").orderBy("load_month")
    return unpivoted.withColumns(
        {
            "fill_rate": fill_rate,
            "fill_rate_change": fill_rate - F.lag(fill_rate).over(month_window),
        }
    )


def _load_date() -> Column:
    return F.col("_loaded_at").cast("date").alias("load_date")
