"""Helpers that control how often, and with what parallelism, expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import estimate_size_bytes

# Spark's minimum file split size, which applies no matter how expensive the rows are to process.
MIN_SPLIT_BYTES = 4 * 1024**2


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new ``columns`` that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown through a projection inlines the projected expressions into the filter, once per
    reference. Spark cannot push the filter below a generator, so a generator produces the columns.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if its files are too small to use all cores; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * MIN_SPLIT_BYTES // 2
        else df
    )
