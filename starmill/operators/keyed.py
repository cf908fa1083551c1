"""Deduplication, aggregation and merge operations by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import (
    fits_broadcast,
    apply_bloom_filter,
    null_safe_join,
    spread_join,
    materialize_unless_broadcastable,
)

# Maximum number of rows per key to sort in a single task.
MAX_ROWS_TO_SORT = 1_000_000

# Number of hash buckets used to detect skewed keys. Bounds the data shuffled and collected.
KEY_BUCKETS = 16_384


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle (``WindowGroupLimit``), so a hot
    key shuffles only ``n`` rows per task instead of sending all its rows to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Null is treated as a regular key value."""
    return top_n_per_key(rows, key, order_by, 1, "_position").drop("_position")


def aggregate_for_keys(
    agg_func: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    keys: DataFrame,
    nullable: bool = True,
) -> DataFrame:
    """Compute ``agg_func(rows)`` for the given ``keys`` only, using null-safe matching.

    ``agg_func`` must group by the columns of ``keys``. Rows are filtered during the scan, by a broadcast
    semi join if the keys are small enough and otherwise by a Bloom filter, whose false positives are
    dropped after aggregation. Input rows never go through a shuffle join, so hot keys cause no join
    skew. With ``nullable=False``, the final join can reuse the aggregation's partitioning.
    """
    keys = materialize_unless_broadcastable(keys.distinct())
    if fits_broadcast(keys):
        return agg_func(
            null_safe_join(rows, F.broadcast(keys), keys.columns, "left_semi")
        )
    aggregated = agg_func(apply_bloom_filter(rows, keys))
    if nullable:
        return null_safe_join(aggregated, keys, keys.columns, "left_semi")
    return aggregated.join(keys, keys.columns, "left_semi").select(*aggregated.columns)


def aggregate_with_skew_handling(
    rows: DataFrame,
    key: Sequence[str],
    sort_agg_func: Callable[[DataFrame], DataFrame],
    skew_agg_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate by ``key``, handling skewed keys separately. Null is treated as a regular key value.

    Both functions must produce the same result. ``sort_agg_func`` may send all rows of a key to one
    task, which needs a single shuffle. Keys too large for that go to ``skew_agg_func``, along with
    any keys in the same hash bucket.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(KEY_BUCKETS))
    skewed_counts = (
        rows.groupBy(bucket).count().filter(F.col("count") > MAX_ROWS_TO_SORT)
    )
    skewed_buckets = (
        []
        if fits_broadcast(rows)
        else [bucket_id for bucket_id, _ in skewed_counts.collect()]
    )
    if not skewed_buckets:
        return sort_agg_func(rows)
    return sort_agg_func(rows.filter(~bucket.isin(skewed_buckets))).unionByName(
        skew_agg_func(rows.filter(bucket.isin(skewed_buckets)))
    )


def get_rows_to_insert(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first batch row for each key not in ``existing``, like ``ON CONFLICT DO NOTHING``.

    Key matching is null-safe. For a large table, existing keys are unioned with the batch and take
    priority during deduplication, so the batch is shuffled once instead of once to deduplicate and
    again to anti join. Existing keys are first pruned to those that occur in the batch or pass a
    Bloom filter of its keys.
    """
    existing_keys = existing.select(*key)
    batch_keys = batch.select(*key)
    if fits_broadcast(existing_keys):
        return deduplicate(
            null_safe_join(batch, F.broadcast(existing_keys), key, "left_anti"),
            key,
            order_by,
        )
    if fits_broadcast(batch_keys):
        existing_keys = null_safe_join(
            existing_keys, F.broadcast(batch_keys), key, "left_semi"
        )
    else:
        existing_keys = apply_bloom_filter(existing_keys, batch_keys)
    candidates = batch.unionByName(
        existing_keys.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    deduplicated = deduplicate(
        candidates, key, [F.desc_nulls_last("_stored"), *order_by]
    )
    return deduplicated.filter(F.col("_stored").isNull()).drop("_stored")


def replace_by_key(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Drop the rows of ``existing`` whose key occurs in ``batch``, then append the whole batch.

    Both sides may contain duplicate keys, and keys containing a null never match. ``salt_cols``
    names columns that distinguish existing rows with the same key.
    """
    retained = spread_join(
        existing,
        materialize_unless_broadcastable(batch.select(*key).distinct()),
        key,
        salt_cols,
        "left_anti",
    )
    return retained.unionByName(batch).select(*existing.columns)
