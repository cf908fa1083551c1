"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.storage.scratch import materialize

# A hot key is salted into buckets of about this many rows, up to MAX_SALT_BUCKETS buckets.
ROWS_PER_SLICE = 20_000
MAX_SALT_BUCKETS = 8_192

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 1/10,000 of the rows and
# is joined unsalted, so the cap affects only partition balance, never the result.
MAX_HOT_KEYS = 10_000

# The Bloom filter has at most BLOOM_WORDS 64-bit words regardless of the key count, and each key sets
# BLOOM_BITS bits in one word. The false positive rate is about 1% at 10 million keys.
BLOOM_WORDS = 2**21
BLOOM_BITS = 4


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate, which is based on file sizes and does not run a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def materialize_unless_broadcastable(summary: DataFrame) -> DataFrame:
    """Materialize ``summary`` unless its estimated size is already within the broadcast threshold.

    Spark estimates an aggregate or a filter at the size of its input. Materializing a small summary of
    a large table gives it an accurate size, so joining it back no longer shuffles that table.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def salt_bucket_count(row_count: Column) -> Column:
    """Return the number of salt buckets for a key with ``row_count`` rows."""
    return F.least(F.ceil(row_count / ROWS_PER_SLICE), F.lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )


def row_salt(slices: Column, *spread_by: str) -> Column:
    """Return a row's salt. It is hashed from the row's values, so it is deterministic across task retries."""
    return F.pmod(F.xxhash64(*spread_by), slices).cast("int")


def explode_salts(slices: Column) -> Column:
    """Return a generator that emits one row for each of a key's salt buckets."""
    return F.explode(F.sequence(F.lit(0), slices - 1))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided join with null-safe equality, keeping the join key columns from ``left``."""
    key_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows that match ``keys`` on the same-named columns, plus a few false positives. Null matches null.

    The keys are broadcast as a Bloom filter of bounded size, so the rows are filtered without a shuffle.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 6 * BLOOM_BITS) % BLOOM_WORDS
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BLOOM_BITS)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Perform ``rows.join(lookup, key, how)`` for arbitrarily skewed ``rows`` and a ``lookup`` with few rows per key.

    The lookup is broadcast if it is small enough. Otherwise the hot keys are counted first; their rows
    are salted by the ``spread_by`` columns, which should have high cardinality within a key, and their
    lookup rows are replicated once per salt bucket. Adaptive query execution alone does not handle the
    skew when the lookup is an aggregate on the join key. ``how`` is inner, left, left_semi or left_anti.
    If ``rows`` is expensive to compute, pass as ``sized_by`` either a cheaper DataFrame to count the
    keys in, or the keys with precomputed counts in a ``_rows`` column.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    hot_keys = F.broadcast(_find_hot_keys(rows if sized_by is None else sized_by, key))
    bucket_count = F.coalesce("_slices", F.lit(1))
    salted_rows = null_safe_join(rows, hot_keys, key, "left").withColumn(
        "_slice", row_salt(bucket_count, *spread_by)
    )
    replicated_lookup = null_safe_join(lookup, hot_keys, key, "left").withColumn(
        "_slice", explode_salts(bucket_count)
    )
    return (
        salted_rows.drop("_slices")
        .join(replicated_lookup.drop("_slices"), [*key, "_slice"], how)
        .drop("_slice")
    )


def _find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    key_counts = (
        rows
        if "_rows" in rows.columns
        else rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    )
    hot_keys = (
        key_counts.filter(F.col("_rows") > ROWS_PER_SLICE)
        .orderBy(F.desc("_rows"), *key)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(*key, salt_bucket_count(F.col("_rows")).alias("_slices"))
