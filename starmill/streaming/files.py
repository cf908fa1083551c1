"""Streaming file registration and ingestion. Both insert only new keys, so they are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.times import utc_now
from starmill.ingestion.ledger import DOWNLOAD_ORDER, record_versions
from starmill.ingestion.loading import (
    LOAD_BATCH_BYTES,
    USER_KEY,
    batch_by_size,
    load_files,
)
from starmill.sources.landing import (
    fingerprint_lines,
    land_downloads,
    strip_version_prefixes,
)
from starmill.storage.scratch import ScratchScope
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse
from starmill.streaming.runner import for_each_batch


def maintain_ledger(
    downloads: DataFrame,
    current_lines: Callable[[], DataFrame],
    ledger: Table,
    store_folder: str,
) -> DataStreamWriter:
    """Record new file versions from the ``downloads`` stream in the ledger. ``current_lines`` returns their lines."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        record_versions(
            ledger,
            fingerprint_lines(
                batch_df, _filter_by_download_id_range(batch_df, current_lines())
            ),
            store_folder,
        )

    return for_each_batch(downloads, ledger, process_batch)


def load_arriving_files(
    downloads: DataFrame,
    warehouse: Warehouse,
    clock: Callable[[], datetime] = utc_now,
    key: Sequence[str] = USER_KEY,
    current_lines: Callable[[], DataFrame] | None = None,
    group_bytes: int = LOAD_BATCH_BYTES,
) -> DataStreamWriter:
    """Load a stream of gzipped JSON Lines files, such as one from ``watch_folder``, in download order.

    If ``current_lines`` is given, the input is a stream of download rows, each landed as a file on
    arrival. A batch is committed in groups of about ``group_bytes``, and a batch replayed after a
    restart resumes after the last committed group. A download with a malformed line is recorded in
    the warehouse's ``rejected_files`` without failing the stream.
    """
    progress = warehouse.table("stream_progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if progress.notes.get("batch_id") == batch_id:
            batch_df = batch_df.join(progress.read(), "download_id", "left_anti")
        with ScratchScope(warehouse.spark) as scratch:
            if current_lines:
                landed_df = scratch.keep(
                    land_downloads(
                        batch_df,
                        _filter_by_download_id_range(batch_df, current_lines()),
                        scratch.folder(),
                    )
                )
            else:
                landed_df = scratch.keep(strip_version_prefixes(batch_df))
            for group_df in batch_by_size(landed_df, DOWNLOAD_ORDER, group_bytes):
                load_files(warehouse, group_df, DOWNLOAD_ORDER, clock(), key)
                write_progress = (
                    progress.append
                    if progress.notes.get("batch_id") == batch_id
                    else progress.replace
                )
                write_progress(group_df.select("download_id"), batch_id=batch_id)

    return for_each_batch(downloads, warehouse.raw, process_batch)


def _filter_by_download_id_range(
    downloads: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Filter lines to the downloads' ID range, so Parquet predicate pushdown can skip data outside it."""
    min_id, max_id = downloads.agg(F.min("download_id"), F.max("download_id")).first()
    return lines_df.filter(F.col("download_id").between(min_id, max_id))
