"""Land, fingerprint and archive downloads incrementally, so a run's cost scales with new data only.

A download id is unique only within its *feed*: the source table or folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.ingestion import ledger
from starmill.operators.joins import spread_join, materialize_unless_broadcastable
from starmill.schemas import VERSION_KEY
from starmill.sources import landing
from starmill.storage.scratch import ScratchScope
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse


def land_downloads(
    warehouse: Warehouse, downloads: DataFrame, lines: DataFrame, feed: str
) -> DataFrame:
    """The ``downloads`` as gzip files in the warehouse's landing folder, written unless they are there."""
    folder = warehouse.folder(f"landing/{feed}")
    results_table = warehouse.table(f"landed_downloads/{feed}")
    return _process_downloads_once(
        results_table, downloads, lambda df: landing.land_downloads(df, lines, folder)
    )


def hash_downloads(
    warehouse: Warehouse, landed_downloads: DataFrame, feed: str
) -> DataFrame:
    """Add content hashes to landed downloads, reading only the files that no earlier run hashed."""
    return _process_downloads_once(
        warehouse.table(f"fingerprints/{feed}"),
        landed_downloads,
        landing.fingerprint_files,
    )


def read_folder_downloads(warehouse: Warehouse, folder: str) -> DataFrame:
    """Return the gzip files under a folder as landed, fingerprinted downloads."""
    return landing.strip_version_prefixes(
        hash_downloads(
            warehouse, landing.list_folder(warehouse.spark, folder), "folder"
        )
    )


def find_pending_downloads(
    ledger_entries: DataFrame, downloads: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the earliest download of each pending version in ``ledger_entries``, with its hash.

    Only downloads whose file name matches a pending version are hashed.
    """
    pending = ledger.get_pending_versions(ledger_entries).select(*VERSION_KEY)
    pending_names = materialize_unless_broadcastable(
        pending.select("file_name").distinct()
    )
    candidates = materialize_unless_broadcastable(
        spread_join(
            downloads, pending_names, ["file_name"], ["download_id"], "left_semi"
        )
    )
    hashed = landing.fingerprint_lines(candidates, lines)
    return ledger.get_earliest_downloads(hashed).join(
        pending, list(VERSION_KEY), "left_semi"
    )


def archive(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Copy unarchived versions from landed, fingerprinted ``downloads`` to the archive, and index them."""
    folder = warehouse.archive_folder
    archived = warehouse.archive.read()
    # Versions of the same file can share a hash prefix, in which case their versioned paths collide.
    new_versions = ledger.find_new_versions(downloads, archived).withColumn(
        "file_path", landing.archive_path(folder)
    )
    candidates = new_versions.join(
        archived.select("file_path", F.lit(True).alias("is_taken")), "file_path", "left"
    )
    is_duplicate_path = (
        F.row_number().over(Window.partitionBy("file_path").orderBy("file_hash")) > 1
    )
    with ScratchScope(warehouse.spark) as scratch:
        versions = scratch.keep(
            candidates.withColumn("is_taken", F.coalesce("is_taken", is_duplicate_path))
        )
        warehouse.archive.append(
            landing.archive_files(versions, folder, F.col("is_taken"))
        )


def archive_and_record(warehouse: Warehouse, downloads: DataFrame) -> None:
    """Archive the versions in ``downloads``, and record any that are missing from the ledger as pending.

    The archive commits first, so a recorded version can be loaded even if its landing file changes or is deleted.
    """
    archive(warehouse, downloads)
    unrecorded = warehouse.archive.read().join(
        warehouse.ledger.read(), list(VERSION_KEY), "left_anti"
    )
    warehouse.ledger.append(
        ledger.build_pending_entries(unrecorded, F.col("file_path"))
    )


def _process_downloads_once(
    results_table: Table,
    downloads: DataFrame,
    process: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if results_table.is_empty():
        return results_table.append(process(downloads))
    results_table.append(
        process(downloads.join(results_table.read(), "download_id", "left_anti"))
    )
    return results_table.read().join(downloads, "download_id", "left_semi")
