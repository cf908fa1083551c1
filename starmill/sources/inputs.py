"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in one input directory.

A warehouse root can also serve as the input directory, so reports and checks can run on its tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.schemas import INPUT_SCHEMAS
from starmill.storage.locations import Location
from starmill.storage.table import Table

# Process a backlog in micro-batches of about this size so progress is checkpointed incrementally.
BYTES_PER_BATCH = 256 * 1024**3

# By default, a file stream silently skips files over a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    table = Table(spark, f"{input_dir}/{name}")
    if table.version:
        return table.read().select(*StructType.fromDDL(INPUT_SCHEMAS[name]).names)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def stream_input(
    spark: SparkSession, input_dir: str, name: str, all_at_once: bool = False
) -> DataFrame:
    """Read an input table as a stream, processing each existing or newly added file once.

    The file source does not guarantee row order. Order-dependent consumers should set ``all_at_once``
    to get all available data in one micro-batch, then sort and split it themselves.
    """
    rate_limit_options = {} if all_at_once else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        **rate_limit_options, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{input_dir}/{{{name}.parquet}}")


def bootstrap_from_input(table: Table, input_dir: str, name: str) -> None:
    """Initialize a table with no commits from the input table, if it exists, without copying its files."""
    if not Location(table.spark, input_dir).exists():
        raise FileNotFoundError(input_dir)
    path = f"{input_dir}/{name}.parquet"
    if not table.version and Location(table.spark, path).exists():
        table.adopt(path)
