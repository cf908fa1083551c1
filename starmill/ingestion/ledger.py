"""The file ledger: one row per file version, keyed by file name and content hash.

All ``downloads`` arguments must already be fingerprinted, that is, have a ``file_hash`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.file_names import file_category, versioned_path
from starmill.operators.joins import spread_join
from starmill.operators.keyed import deduplicate, get_rows_to_insert
from starmill.operators.ordering import with_position, with_previous
from starmill.schemas import VERSION_KEY
from starmill.storage.table import Table

DOWNLOAD_ORDER = ("download_time", "download_id")
LOAD_ORDER = ("download_time", "file_name", "file_hash")


def get_earliest_downloads(downloads: DataFrame) -> DataFrame:
    """Return the earliest download of each version."""
    return deduplicate(downloads, VERSION_KEY, DOWNLOAD_ORDER)


def find_new_versions(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the earliest download of each version that is not in the ledger."""
    return get_rows_to_insert(ledger, downloads, VERSION_KEY, DOWNLOAD_ORDER)


def build_pending_entries(versions: DataFrame, file_path: Column) -> DataFrame:
    """Build ledger entries for versions that are stored at ``file_path`` but not yet loaded."""
    return versions.withColumns({"file_path": file_path, "loaded_to_dw": F.lit(False)})


def record_versions(ledger: Table, downloads: DataFrame, storage_folder: str) -> None:
    """Record new versions as pending, with paths under ``storage_folder``. Existing entries are unchanged."""
    ledger.append(
        build_pending_entries(
            find_new_versions(downloads, ledger.read()), _storage_path(storage_folder)
        )
    )


def mark_loaded(ledger: Table, entries: DataFrame) -> None:
    """Mark the given ledger entries as loaded."""
    ledger.upsert(entries.withColumn("loaded_to_dw", F.lit(True)))


def get_pending_versions(ledger: DataFrame) -> DataFrame:
    """Return the ledger entries that have not been loaded yet."""
    return ledger.filter(~F.col("loaded_to_dw"))


def build_load_queue(ledger: DataFrame) -> DataFrame:
    """Return the pending versions with their category and position in the load order."""
    queued = with_position(get_pending_versions(ledger), "load_position", LOAD_ORDER)
    category = file_category(F.col("file_name")).alias("category")
    return queued.select(*VERSION_KEY, "file_path", category, "load_position")


def summarize_backlog(
    ledger: DataFrame, downloads: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Summarize pending versions by category and ``state``: ``ready``, ``rejected`` or ``no_download``.

    ``downloads`` must have at most one row per version. The next load picks up only the ready versions;
    the others stay pending and need manual intervention.
    """
    downloads_with_reason = downloads.join(
        rejected.select("download_id", "reason"), "download_id", "left"
    )
    states = downloads_with_reason.select(
        *VERSION_KEY,
        F.when(F.col("reason").isNull(), "ready").otherwise("rejected").alias("state"),
    )
    return (
        get_pending_versions(ledger)
        .join(states, list(VERSION_KEY), "left")
        .fillna({"state": "no_download"})
        .groupBy(file_category(F.col("file_name")).alias("category"), "state")
        .agg(
            F.count("*").alias("versions"),
            F.min("download_time").alias("waiting_since"),
        )
    )


def detect_changes(downloads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag whether each download changed since the previous fetch of its URL, and whether it is in the ledger."""
    with_previous_hash = with_previous(
        downloads, ["source_url"], DOWNLOAD_ORDER, {"file_hash": "previous_hash"}
    )
    known_versions = ledger.select(*VERSION_KEY, F.lit(True).alias("known"))
    return spread_join(
        with_previous_hash, known_versions, VERSION_KEY, ["download_id"], "left"
    ).select(
        "download_id",
        "file_hash",
        "previous_hash",
        (~F.col("file_hash").eqNullSafe(F.col("previous_hash"))).alias("changed"),
        F.col("known").isNotNull().alias("known"),
    )


def flag_missing_versions(
    downloads: DataFrame, ledger: DataFrame, storage_folder: str
) -> DataFrame:
    """Return each download's path in ``storage_folder``, flagged if the ledger has no entry with that path and hash."""
    join_keys = ["file_path", "file_hash"]
    stored = ledger.select(*join_keys).distinct().withColumn("stored", F.lit(True))
    downloads_with_path = downloads.withColumn(
        "file_path", _storage_path(storage_folder)
    )
    return spread_join(
        downloads_with_path, stored, join_keys, ["download_id"], "left"
    ).select("download_id", "file_path", F.col("stored").isNull().alias("needed"))


def _storage_path(storage_folder: str) -> Column:
    return versioned_path(storage_folder, F.col("file_name"), F.col("file_hash"))
