"""Reusable data quality checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.statistics import is_outlier, safe_divide, z_score
from starmill.functions.times import HOUR, SECOND, elapsed_units, timestamp_literal
from starmill.operators.joins import spread_join, materialize_unless_broadcastable
from starmill.settings import MIN_REVIEW_COUNT, OUTLIER_Z_THRESHOLD
from starmill.sources.literals import create_literal_df

# Freshness thresholds for the latest load: the staging table limit, then the source warn and error limits.
STALE_AFTER_HOURS = 48
WARN_AFTER = timedelta(days=1)
ERROR_AFTER = timedelta(days=2)


def find_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, with that column's name in ``column_name``."""
    null_columns = F.array(
        *(F.when(F.col(name).isNull(), name) for name in required_columns)
    )
    incomplete_rows = df.filter(
        reduce(or_, (F.col(name).isNull() for name in required_columns))
    )
    return incomplete_rows.withColumn("column_name", F.explode(null_columns)).filter(
        F.col("column_name").isNotNull()
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate values with their ``row_count``. Nulls are ignored."""
    return _value_counts(df, column).filter(F.col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[object]
) -> DataFrame:
    """Return values not in ``accepted`` with their ``row_count``. Nulls are ignored."""
    return _value_counts(df.filter(~F.col(column).isin(list(accepted))), column)


def find_orphan_values(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return foreign key values missing from ``parent`` with their ``row_count``. Nulls are ignored.

    Uses a union and one aggregation instead of a join, so hot keys are pre-aggregated before the shuffle.
    """
    parent_keys = parent.select(
        F.col(parent_column).alias(column), F.lit(0).alias("weight")
    )
    child_keys = child.select(column, F.lit(1).alias("weight"))
    key_counts = (
        child_keys.unionByName(parent_keys)
        .filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.sum("weight").alias("row_count"), F.min("weight").alias("lacking"))
    )
    return key_counts.filter(F.col("lacking") == 1).drop("lacking")


def is_out_of_range(column: str, low: float, high: float) -> Column:
    """Return whether the value is outside the inclusive bounds, or null if the value is null."""
    return ~F.col(column).between(low, high)


def out_of_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds. Nulls are ignored."""
    return df.filter(is_out_of_range(column, low, high))


def find_group_outliers(
    df: DataFrame,
    group_column: str,
    value_column: str,
    salt_columns: Sequence[str],
    row_count_threshold: int = MIN_REVIEW_COUNT,
    deviations: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return each group's outlier rows with their ``z_score`` and the group's ``mean`` and ``deviation``.

    Groups with at most ``row_count_threshold`` rows or zero variance are skipped. ``salt_columns``
    distinguish the rows of a large group to mitigate join skew.
    """
    group_stats = df.groupBy(group_column).agg(
        F.count("*").alias("_rows"),
        F.avg(value_column).alias("mean"),
        F.stddev_samp(value_column).alias("deviation"),
    )
    eligible_groups = materialize_unless_broadcastable(
        group_stats.filter(
            (F.col("_rows") > row_count_threshold) & (F.col("deviation") > 0)
        )
    )
    scored = spread_join(
        df,
        eligible_groups.drop("_rows"),
        [group_column],
        salt_columns,
        sized_by=eligible_groups,
    ).withColumn(
        "z_score", z_score(F.col(value_column), F.col("mean"), F.col("deviation"))
    )
    return scored.filter(is_outlier(F.col("z_score"), deviations))


def find_incomplete_groups(
    df: DataFrame, group_column: str, required_columns: Sequence[str]
) -> DataFrame:
    """Return groups that have nulls in a required column, with each column's non-null count and percentage."""
    counts = df.groupBy(group_column).agg(
        F.count("*").alias("total_rows"),
        *(F.count(name).alias(f"{name}_count") for name in required_columns),
    )
    total = F.col("total_rows")
    incomplete_groups = counts.filter(
        reduce(or_, (F.col(f"{name}_count") < total for name in required_columns))
    )
    return incomplete_groups.withColumns(
        {
            f"{name}_completeness": safe_divide(F.col(f"{name}_count"), total) * 100
            for name in required_columns
        }
    )


def hours_before(as_of: datetime, timestamp: Column) -> Column:
    """Return the number of whole hours from ``timestamp`` to ``as_of``."""
    return elapsed_units(timestamp, timestamp_literal(as_of), HOUR)


def find_stale_groups(
    df: DataFrame,
    group_column: str,
    as_of: datetime,
    max_age_hours: int = STALE_AFTER_HOURS,
) -> DataFrame:
    """Return groups whose latest ``_loaded_at`` is more than ``max_age_hours`` whole hours before ``as_of``."""
    load_ages = _get_latest_load_times(df, group_column).withColumn(
        "hours_since_load", hours_before(as_of, F.col("last_loaded_at"))
    )
    return load_ages.filter(F.col("hours_since_load") > max_age_hours)


def classify_freshness(
    df: DataFrame,
    group_column: str,
    expected_groups: Sequence[str],
    as_of: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Assign each expected group a status based on the age of its latest load. Groups with no rows get ``error``."""
    loads = df.filter(F.col(group_column).isin(list(expected_groups))).select(
        group_column, "_loaded_at"
    )
    expected_groups_df = create_literal_df(
        df.sparkSession, ({"name": name} for name in expected_groups), "name string"
    ).toDF(group_column)
    last_loaded_at = F.col("last_loaded_at")
    status = (
        F.when(last_loaded_at >= timestamp_literal(as_of - warn_after), "pass")
        .when(last_loaded_at >= timestamp_literal(as_of - error_after), "warn")
        .otherwise("error")
    )
    return _get_latest_load_times(
        loads.unionByName(expected_groups_df, allowMissingColumns=True), group_column
    ).withColumns(
        {
            "age_seconds": elapsed_units(
                last_loaded_at, timestamp_literal(as_of), SECOND
            ),
            "status": status,
        }
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def _get_latest_load_times(df: DataFrame, group_column: str) -> DataFrame:
    return df.groupBy(group_column).agg(F.max("_loaded_at").alias("last_loaded_at"))
