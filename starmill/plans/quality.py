"""Data quality and load monitoring jobs. A check passes if it returns no rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.plans.common import RUN_TIME, read_reviews, read_staged
from starmill.quality import checks, monitoring, suite
from starmill.settings import CATEGORIES
from starmill.sources.inputs import read_input

REQUIRED_COLUMNS = ("review_id", "asin", "user_id", "overall_rating", "review_time")

# Raw columns that are optional in a source review line.
OPTIONAL_COLUMNS = (
    "asin",
    "parent_asin",
    "reviewer_name",
    "review_text",
    "overall_rating",
    "summary",
    "review_time",
    "helpful_vote",
    "verified_purchase",
)

# Each entry is (table, column, accepted values).
ACCEPTED_VALUES = (
    ("raw_reviews", "category", CATEGORIES),
    ("node_results", "resource_type", ("model", "test")),
    (
        "node_results",
        "node_status",
        ("success", "error", "skipped", "pass", "fail", "warn"),
    ),
)

# Foreign keys, as (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("raw_reviews", "parent_asin", "raw_reviews", "asin"),
    ("review_lines", "download_id", "file_downloads", "download_id"),
    ("node_results", "run_id", "job_runs", "run_id"),
)


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row for each null in a required column of the raw reviews."""
    violations = checks.find_missing_values(
        read_input(spark, input_dir, "raw_reviews"), REQUIRED_COLUMNS
    )
    return violations.select("category", "review_id", "column_name")


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate review IDs in the fact table."""
    return checks.find_duplicate_values(read_reviews(spark, input_dir), "review_id")


def check_accepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the categories, node types and node statuses that are not among the accepted values."""
    violations = (
        checks.find_unaccepted_values(
            read_input(spark, input_dir, table), column, accepted_values
        ).select(
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
            "row_count",
        )
        for table, column, accepted_values in ACCEPTED_VALUES
    )
    return reduce(DataFrame.unionByName, violations)


def check_relationships(spark: SparkSession, input_dir: str) -> DataFrame:
    """List foreign key values that reference a missing parent product, download or run."""

    def find_orphans(
        child_table: str, child_col: str, parent_table: str, parent_col: str
    ) -> DataFrame:
        children = read_input(spark, input_dir, child_table)
        parents = read_input(spark, input_dir, parent_table)
        return checks.find_orphan_values(
            children, child_col, parents, parent_col
        ).select(
            F.lit(f"{child_table}.{child_col}").alias("child"),
            F.col(child_col).cast("string").alias("orphan_value"),
            "row_count",
        )

    return reduce(
        DataFrame.unionByName,
        (find_orphans(*relationship) for relationship in RELATIONSHIPS),
    )


def check_rating_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the reviews rated outside one to five stars."""
    return suite.find_invalid_ratings(read_reviews(spark, input_dir))


def check_review_length(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the reviews whose text is implausibly long."""
    return suite.find_overlong_reviews(read_reviews(spark, input_dir))


def check_vote_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the reviews whose helpful vote count is an outlier for their product."""
    return suite.vote_outliers(read_reviews(spark, input_dir))


def check_resent_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate reviews stored under different IDs or categories."""
    return monitoring.find_duplicate_reviews(read_reviews(spark, input_dir))


def check_review_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the reviews whose timestamp was sent in seconds, is after their load time, or is out of range."""
    return monitoring.find_implausible_timestamps(
        read_input(spark, input_dir, "raw_reviews")
    )


def check_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the staging tables with nulls in a key column or the rating."""
    return suite.incomplete_staging(read_staged(spark, input_dir))


def check_table_freshness(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the staging tables whose latest load is more than 48 hours old."""
    return suite.stale_staging(read_staged(spark, input_dir), run_time)


def source_freshness(
    spark: SparkSession, input_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify each category's freshness as pass, warn or error by the age of its latest load."""
    return checks.classify_freshness(
        read_input(spark, input_dir, "raw_reviews"), "category", CATEGORIES, run_time
    )


def load_volume_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the days on which a category's load volume deviates sharply from the previous two weeks."""
    return monitoring.detect_volume_anomalies(
        read_input(spark, input_dir, "raw_reviews")
    )


def column_fill_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the fill rate of each optional raw column per category and load month."""
    return monitoring.compute_fill_rates(
        read_input(spark, input_dir, "raw_reviews"), OPTIONAL_COLUMNS
    )


def late_reviews_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count late-arriving reviews (those behind the high-water mark) per load day."""
    return monitoring.count_late_arrivals(read_reviews(spark, input_dir))


def user_key_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the data loss from deduplicating to each user's first review per category."""
    return monitoring.measure_user_deduplication_loss(read_staged(spark, input_dir))
