"""Stratified sharding: shuffle a corpus into shards that each preserve the overall source mix.

Rows are shuffled within their source by a seeded hash, and a row's rank divided by the size of its
source gives it a fractional rank between 0 and 1. Sorting by it interleaves the sources evenly, so any
contiguous slice, such as a shard or a shard prefix, holds the sources in their overall proportions.
Only Spark built-in functions are used.

No window partition spans a whole source or shard. Both orderings are split into range buckets, which
are numbered independently and offset by the cumulative row count of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.frames import (
    low_disk_usage,
    hash_to_unit_interval,
    unwrap_rows,
    wrap_rows,
)
from starmill.session import get_shuffle_partitions
from starmill.storage.scratch import ScratchScope, materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace the zero-based columns ``shard`` and ``slot``, a gapless row index within the shard.

    Shard sizes differ by at most one row. The result depends only on ``source``, ``key`` and the seed,
    not on partitioning. Null is treated as its own source. Rows with the same source and key get
    adjacent ranks, in arbitrary order. All other columns pass through regardless of name, including null,
    empty and long texts. With fewer rows than shards, including empty input, some shards stay empty.
    """
    _validate_shard_count(num_shards)
    with low_disk_usage(df.sparkSession):
        return _split_into_shards(
            materialize(_with_fractional_rank(df, source, key, seed)), num_shards
        )


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Write the result of ``assign_shards`` as Parquet to a new ``folder``, then read it back and return it.

    Each shard is a partition directory ``shard=N``. Reading its files in name order yields rows in slot order.
    """
    _validate_shard_count(num_shards)
    spark = df.sparkSession
    with low_disk_usage(spark), ScratchScope(spark) as scratch:
        sharded = _split_into_shards(
            scratch.keep(_with_fractional_rank(df, source, key, seed)), num_shards
        )
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(folder)
    return spark.read.schema(sharded.schema).parquet(folder)


def _validate_shard_count(num_shards: int) -> None:
    if num_shards < 1:
        raise ValueError("there must be at least one shard")


def _with_fractional_rank(
    df: DataFrame, source: str, key: Sequence[str], seed: int
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    hashed = wrap_rows(df, source=F.struct(source), draw=F.xxhash64(F.lit(seed), *key))
    hashed = hashed.withColumn(
        "range",
        _range_bucket(
            hash_to_unit_interval(F.col("draw")),
            get_shuffle_partitions(df.sparkSession),
        ),
    )
    source_window = Window.partitionBy("source")
    range_offset = F.sum("count").over(source_window.orderBy("range")) - F.col("count")
    counts = hashed.groupBy("source", "range").count()
    offsets = counts.select(
        "source",
        "range",
        range_offset.alias("before"),
        F.sum("count").over(source_window).alias("size"),
    )
    range_window = Window.partitionBy("source", "range").orderBy(
        "draw", *(F.col("row")[name] for name in key)
    )
    ranked = hashed.withColumn("place", F.row_number().over(range_window) - 1).join(
        offsets, ["source", "range"]
    )
    # Give each source its own phase offset. Otherwise all single-row sources would land in the same shard.
    phase = hash_to_unit_interval(F.xxhash64(F.lit(seed), "source"))
    fraction = (F.col("before") + F.col("place") + phase) / F.col("size")
    return ranked.select("row", "source", fraction.alias("fraction"))


def _split_into_shards(ranked: DataFrame, num_shards: int) -> DataFrame:
    """Number the materialized rows by fractional rank and split them evenly. Collects one count per range."""
    num_ranges = get_shuffle_partitions(ranked.sparkSession)
    bucketed = ranked.withColumn("range", _range_bucket(F.col("fraction"), num_ranges))
    counts = dict(bucketed.groupBy("range").count().collect())
    offsets = list(
        accumulate((counts.get(index, 0) for index in range(num_ranges)), initial=0)
    )
    range_offset = F.lit(offsets).cast("array<bigint>")[F.col("range")]
    range_window = Window.partitionBy("range").orderBy("fraction", "source")
    indexed = bucketed.repartitionById(num_ranges, "range").withColumn(
        "place", range_offset + F.row_number().over(range_window) - 1
    )
    indexed = indexed.withColumn(
        "shard", F.expr(f"place * {num_shards} div {max(offsets[-1], 1)}")
    )
    slot = F.col("place") - F.expr(
        f"(shard * {offsets[-1]} + {num_shards - 1}) div {num_shards}"
    )
    return unwrap_rows(indexed, {"shard": F.col("shard").cast("int"), "slot": slot})


def _range_bucket(fraction: Column, num_ranges: int) -> Column:
    return F.least((fraction * num_ranges).cast("int"), F.lit(num_ranges - 1))
