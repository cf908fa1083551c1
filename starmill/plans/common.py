"""Default parameters and input helpers shared by the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.times import timestamp_literal
from starmill.ingestion import arrivals
from starmill.models.fact import select_product_reviews
from starmill.models.staging import stage_reviews
from starmill.sources.inputs import read_input, bootstrap_from_input
from starmill.storage.warehouse import Target, Warehouse

# Default run time. Jobs never read the system clock, so runs are reproducible.
RUN_TIME = datetime(2024, 7, 1)

# Run time for ingesting the later downloads.
SECOND_RUN_TIME = datetime(2024, 8, 1)

# Feeds in arrival order. Each downloads table maps to the table holding its lines.
FIRST_FEED = "file_downloads"
LATER_FEED = "later_downloads"
LINE_TABLES_BY_FEED = {FIRST_FEED: "review_lines", LATER_FEED: "later_review_lines"}

# Incremental jobs bootstrap a missing target table from rows loaded before this timestamp.
CUTOFF = datetime(2024, 6, 1)

# Storage directory recorded in the ledger for file versions. Nothing is written to it.
STORE_FOLDER = "/data/reviews"

# Product mart metrics returned by the refresh jobs.
MART_METRICS = ("review_count", "avg_rating", "total_helpful_votes", "last_review_date")


def read_staged(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all raw reviews and apply the staging transformations."""
    return stage_reviews(read_input(spark, input_dir, "raw_reviews"))


def read_reviews(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the staged reviews that have a product ID."""
    return select_product_reviews(read_staged(spark, input_dir))


def read_downloads(
    spark: SparkSession, input_dir: str, feed: str = FIRST_FEED
) -> tuple[DataFrame, DataFrame]:
    """Read a feed's downloads and their lines."""
    return read_input(spark, input_dir, feed), read_input(
        spark, input_dir, LINE_TABLES_BY_FEED[feed]
    )


def land_input(
    warehouse: Warehouse, input_dir: str, feed: str = FIRST_FEED
) -> DataFrame:
    """Write the input's downloads to the warehouse's landing folder as gzip files, and list them."""
    return arrivals.land_downloads(
        warehouse, *read_downloads(warehouse.spark, input_dir, feed), feed
    )


def fingerprint_input(
    warehouse: Warehouse, input_dir: str, feed: str = FIRST_FEED
) -> DataFrame:
    """Land the input downloads and return them with their file hashes."""
    return arrivals.hash_downloads(
        warehouse, land_input(warehouse, input_dir, feed), feed
    )


def open_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    *bootstrap_tables: str,
    target: Target = Target(),
) -> Warehouse:
    """Open the warehouse in ``output_dir``, initializing any missing ``bootstrap_tables`` from the input."""
    warehouse = Warehouse(spark, output_dir, target)
    tables = {
        "raw_reviews": warehouse.raw,
        "file_ledger": warehouse.ledger,
        "run_log": warehouse.run_log,
    }
    for name in bootstrap_tables:
        bootstrap_from_input(tables[name], input_dir, name)
    return warehouse


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate matching rows loaded before ``cutoff``."""
    return F.col("_loaded_at") < timestamp_literal(cutoff)
