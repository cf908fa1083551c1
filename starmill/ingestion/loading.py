"""Exactly-once loading of landed files into the raw table.

The backlog is processed in batches, in load order. Each batch is written in one atomic commit before its
files are marked as loaded in the ledger. If a run fails between those steps, the retry is idempotent: all
keys already exist, so it inserts nothing and marks the batch. Earlier batches are not read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.file_names import file_category
from starmill.functions.times import timestamp_literal
from starmill.ingestion import ledger
from starmill.ingestion.arrivals import archive_and_record
from starmill.ingestion.validation import (
    FILE_COLUMNS,
    accepted_lines,
    parse_files,
    summarize_rejections,
)
from starmill.operators.keyed import get_rows_to_insert
from starmill.operators.ordering import with_running_total
from starmill.schemas import VERSION_KEY
from starmill.sources.landing import compressed_size
from starmill.storage.scratch import ScratchScope, materialize, used_up
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse

# Approximate number of compressed bytes loaded per commit.
LOAD_BATCH_BYTES = 256 * 1024**3

# With this key the review id is the user id, so deduplication keeps one review per user and category.
USER_KEY = ("category", "review_id")

# This key allows multiple reviews per user and drops only redelivered duplicates.
REVIEW_KEY = ("category", "user_id", "asin", "unix_review_time")


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: its input files, the rejected files among them, and the inserted rows."""

    files: DataFrame
    rejected: DataFrame
    added: DataFrame


def append_new_reviews(
    raw_table: Table,
    reviews: DataFrame,
    files: DataFrame,
    order_by: Sequence[str],
    loaded_at: datetime,
    key: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Append the first review parsed from ``files`` for each new key, ordered by ``order_by`` and line number.

    Each row's category is derived from its ``file_name``, and only those categories are scanned for existing keys.
    Returns the inserted rows, read back from the table.
    """
    category = file_category(F.col("file_name"))
    lineage = {
        "_loaded_at": timestamp_literal(loaded_at),
        "_source_file": F.col("file_name"),
    }
    rows = (
        _with_category(_with_hash(reviews))
        .withColumns(lineage)
        .withColumn("review_id", _review_id(key))
    )
    categories = (
        [name for (name,) in files.select(category).distinct().collect()]
        if "category" in key
        else None
    )
    return raw_table.append(
        get_rows_to_insert(
            raw_table.read(only=categories), rows, key, [*order_by, "line_no"]
        )
    )


def record_rejections(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Upsert downloads that have invalid lines in ``parsed`` into the rejected files table, and return them."""
    return warehouse.rejected_files.upsert(
        summarize_rejections(_with_hash(parsed), "file_hash")
    )


def load_files(
    warehouse: Warehouse,
    landed: DataFrame,
    order_by: Sequence[str],
    loaded_at: datetime,
    key: Sequence[str] = USER_KEY,
) -> LoadResult:
    """Load landed downloads in one commit. A file with any invalid line is recorded as rejected and skipped."""
    # Download ids can collide across feeds, so prefer the hash: a file's validity depends only on its content.
    file_key = "file_hash" if "file_hash" in landed.columns else "download_id"
    with ScratchScope(warehouse.spark) as scratch:
        metadata_columns = dict.fromkeys([*FILE_COLUMNS, file_key, *order_by])
        parsed = scratch.keep(
            parse_files(_with_category(landed.select(*metadata_columns, "parts")))
        )
        rejected = record_rejections(warehouse, parsed)
        added = append_new_reviews(
            warehouse.raw,
            accepted_lines(parsed, rejected, file_key),
            landed,
            order_by,
            loaded_at,
            key,
        )
    return LoadResult(landed, rejected, added)


def batch_by_size(
    landed: DataFrame, order_by: Sequence[str], group_bytes: int = LOAD_BATCH_BYTES
) -> Iterator[DataFrame]:
    """Yield batches of whole files, about ``group_bytes`` each, following the total ordering ``order_by``."""
    total_bytes = landed.agg(F.sum(compressed_size())).first()[0]
    if total_bytes is None:
        return
    if total_bytes <= group_bytes:
        yield landed
        return
    with_cumulative_size = with_running_total(
        landed, "_through", order_by, compressed_size()
    )
    batch_id_col = F.floor((F.col("_through") - compressed_size()) / group_bytes)
    for (batch_id,) in sorted(
        with_cumulative_size.select(batch_id_col).distinct().collect()
    ):
        yield materialize(
            with_cumulative_size.filter(batch_id_col == batch_id).drop("_through")
        )


def get_pending_files(
    warehouse: Warehouse, downloads: DataFrame | None = None
) -> DataFrame:
    """Return pending ledger entries whose content is in the archive or in landed, fingerprinted ``downloads``."""
    available = warehouse.archive.read().drop("file_path")
    if downloads is not None:
        available = ledger.get_earliest_downloads(
            available.unionByName(downloads.select(*available.columns))
        )
    file_parts = available.select(*VERSION_KEY, "download_id", "parts")
    return materialize(
        ledger.get_pending_versions(warehouse.ledger.read()).join(
            file_parts, list(VERSION_KEY)
        )
    )


def load_batches(
    warehouse: Warehouse,
    files: DataFrame,
    loaded_at: datetime,
    key: Sequence[str] = USER_KEY,
    group_bytes: int = LOAD_BATCH_BYTES,
) -> Iterator[LoadResult]:
    """Load files from ``get_pending_files`` in batches, updating the ledger and yielding a result for each batch.

    Previously rejected files are skipped.
    """
    eligible_files = files.join(
        warehouse.rejected_files.read(), list(VERSION_KEY), "left_anti"
    )
    for batch in batch_by_size(eligible_files, ledger.LOAD_ORDER, group_bytes):
        result = load_files(warehouse, batch, ledger.LOAD_ORDER, loaded_at, key)
        ledger.mark_loaded(
            warehouse.ledger,
            batch.join(result.rejected, list(VERSION_KEY), "left_anti"),
        )
        yield result


def load_pending(
    warehouse: Warehouse,
    loaded_at: datetime,
    key: Sequence[str] = USER_KEY,
    downloads: DataFrame | None = None,
    group_bytes: int = LOAD_BATCH_BYTES,
) -> LoadResult:
    """Load the ledger's pending versions from the archive or ``downloads``, and mark them as loaded.

    Versions that are rejected or missing from both sources stay pending.
    """
    files = get_pending_files(warehouse, downloads)
    with used_up(warehouse.spark):
        added = [
            result.added
            for result in load_batches(warehouse, files, loaded_at, key, group_bytes)
        ]
    rejected = warehouse.rejected_files.read().join(
        files, list(VERSION_KEY), "left_semi"
    )
    return LoadResult(
        files,
        rejected,
        reduce(DataFrame.union, added) if added else warehouse.raw.read().limit(0),
    )


def ingest(
    warehouse: Warehouse,
    downloads: DataFrame,
    loaded_at: datetime,
    key: Sequence[str] = USER_KEY,
) -> LoadResult:
    """Archive and record the versions in landed, fingerprinted ``downloads``, then load all pending versions."""
    archive_and_record(warehouse, downloads)
    return load_pending(warehouse, loaded_at, key)


def with_version_outcomes(
    versions: DataFrame, result: LoadResult, default_outcome: str
) -> DataFrame:
    """Add ``rows_added`` and ``outcome``: ``rejected``, ``loaded``, or ``default_outcome`` if not part of the load."""
    join_keys = list(VERSION_KEY)
    counts = result.added.groupBy(
        F.col("_source_file").alias("file_name"), "file_hash"
    ).count()
    report = versions.join(counts, join_keys, "left")
    for flag_name, files in {
        "taken": result.files,
        "rejected": result.rejected,
    }.items():
        report = report.join(
            files.select(*join_keys, F.lit(True).alias(flag_name)), join_keys, "left"
        )
    outcome = (
        F.when(F.col("rejected"), "rejected")
        .when(F.col("taken"), "loaded")
        .otherwise(default_outcome)
    )
    return report.select(
        *versions.columns,
        outcome.alias("outcome"),
        F.coalesce("count", F.lit(0)).alias("rows_added"),
    )


def get_download_outcomes(downloads: DataFrame, result: LoadResult) -> DataFrame:
    """Return each download's ``ingest`` outcome: ``repeat``, ``already_loaded``, ``rejected`` or ``loaded``."""
    version_outcomes = with_version_outcomes(
        ledger.get_earliest_downloads(downloads), result, "already_loaded"
    )
    report = downloads.join(
        version_outcomes.select("download_id", "outcome", "rows_added"),
        "download_id",
        "left",
    )
    category = file_category(F.col("file_name")).alias("category")
    download_outcomes = report.select(
        "download_id", "file_hash", category, "line_count", "outcome", "rows_added"
    )
    return download_outcomes.fillna({"outcome": "repeat", "rows_added": 0})


def get_load_status(warehouse: Warehouse) -> DataFrame:
    """Count raw rows, rows loaded from files, and loaded and pending versions per category."""
    rows = warehouse.raw.read().select(
        "category", F.col("download_id").isNotNull().alias("from_file")
    )
    versions = warehouse.ledger.read().select(
        file_category(F.col("file_name")).alias("category"), "loaded_to_dw"
    )
    return (
        rows.unionByName(versions, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.count("from_file").alias("raw_rows"),
            F.count_if("from_file").alias("rows_added"),
            F.count_if("loaded_to_dw").alias("versions_loaded"),
            F.count_if(~F.col("loaded_to_dw")).alias("versions_pending"),
        )
    )


def _with_hash(rows: DataFrame) -> DataFrame:
    """Add a null ``file_hash`` column if it is missing. Files loaded without the ledger are not hashed."""
    return (
        rows
        if "file_hash" in rows.columns
        else rows.withColumn("file_hash", F.lit(None).cast("string"))
    )


def _with_category(rows: DataFrame) -> DataFrame:
    """Add ``category`` if it is missing. Reusing an existing column avoids parsing the file name for every line."""
    return (
        rows
        if "category" in rows.columns
        else rows.withColumn("category", file_category(F.col("file_name")))
    )


def _review_id(key: Sequence[str]) -> Column:
    """Build the review id from the user id, appending a hash of the key if it allows multiple reviews per user."""
    if "review_id" in key:
        return F.col("user_id")
    return F.concat_ws(
        "-", "user_id", F.substring(F.md5(F.to_json(F.struct(*key))), 1, 24)
    )
