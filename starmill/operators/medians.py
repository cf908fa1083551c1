"""Exact medians per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    rows: DataFrame, key: Sequence[str], value: str, name: str
) -> DataFrame:
    """One row per key with values: their median, the mean of the middle two for an even count.

    It is read off a histogram, so a key costs one row per distinct value however many rows it
    has, and the histogram is sorted on disk instead of being held in memory as ``median`` does.
    """
    histogram = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(*key, value)
        .agg(F.count("*").alias("_rows"))
    )
    ascending = Window.partitionBy(*key).orderBy(value)
    start = Window.unboundedPreceding
    placed = histogram.withColumns(
        {
            "_through": F.sum("_rows").over(
                ascending.rowsBetween(start, Window.currentRow)
            ),
            "_total": F.sum("_rows").over(
                ascending.rowsBetween(start, Window.unboundedFollowing)
            ),
        }
    )
    through = F.col("_through")
    middle = placed.filter(
        F.col("_total").between(2 * (through - F.col("_rows")), 2 * through)
    )
    return middle.groupBy(*key).agg(F.avg(value).alias(name))


def middle_value(key: Sequence[str], value: str) -> Column:
    """Window: the value in the one or two middle rows of each key, whose mean is its median; null in the others."""
    ascending = Window.partitionBy(*key).orderBy(F.asc_nulls_last(value))
    place = F.row_number().over(ascending)
    total = F.count(value).over(
        ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return F.when(F.abs(2 * place - 1 - total) <= 1, F.col(value))
