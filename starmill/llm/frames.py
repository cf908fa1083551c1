"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.session import temporary_settings


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def wrap_rows(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the helper columns to avoid name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in helper_cols.items()),
    )


def unwrap_rows(wrapped_df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing same-named columns in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in wrapped_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return wrapped_df.select(*columns.values())


def document_key(doc_id: str, text: str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same id but different text."""
    # Match the type read from Parquet, so a join with stored keys needs no cast and preserves partitioning.
    return F.struct(doc_id, F.xxhash64(text)).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def row_hash() -> Column:
    """Hash all columns, regardless of type. As a join salt, this distributes even rows with the same text."""
    return F.xxhash64(F.struct("*").cast("string"))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return F.shiftright(hash_col, 12) / 2.0**52 + 0.5


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    exponents = F.sequence(
        F.log2(F.array_size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(exponents, F.lit(0), advance)


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which writes use Zstandard and clean up shuffle files on completion.

    Spark otherwise retains shuffle files until their plan is garbage-collected, so a multi-step
    job would need disk space for all of its shuffles at once.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return temporary_settings(spark, settings)
