"""Order-dependent calculations that avoid unpartitioned or skewed windows.

Rows are range-partitioned by the sort order. Each partition is processed by its own task, and its
results are offset by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.storage.scratch import materialize


def with_running_total(
    rows: DataFrame, output_col: str, order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row, as ``output_col``.

    ``amount`` must be a non-null integer, and ``order_by`` must define a total order. The partitions
    are materialized first because their boundaries are sampled and must not change between computing
    the totals and applying the window. One total per partition is collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.lit(list(offsets))[F.col("_range")]
    return partitioned.withColumn(output_col, F.sum(amount).over(window) + offset).drop(
        "_range"
    )


def with_running_count(
    rows: DataFrame, output_col: str, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Add an inclusive running count of rows matching ``condition``. ``order_by`` must define a total order."""
    return with_running_total(
        rows, output_col, order_by, F.when(condition, 1).otherwise(0)
    )


def with_position(
    rows: DataFrame, output_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order_by`` must define a total order."""
    return with_running_count(rows, output_col, order_by, F.lit(True))


def with_previous(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row with the same non-null ``key``, like ``lag``.

    ``lag_cols`` maps each source column to its output column name.
    """
    numbered = with_position(rows, "_position", [*key, *order_by])
    lagged = numbered.select(
        *key,
        (F.col("_position") + 1).alias("_position"),
        *(
            F.col(source_col).alias(output_col)
            for source_col, output_col in lag_cols.items()
        ),
    )
    return numbered.join(lagged, [*key, "_position"], "left").drop("_position")
