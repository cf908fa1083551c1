"""Jobs that track, inspect and load review files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.functions.file_names import versioned_name
from starmill.ingestion import arrivals, ledger, loading, profiling, validation
from starmill.operators.evaluation import ensure_parallelism
from starmill.operators.joins import spread_join
from starmill.plans.common import (
    LINE_TABLES_BY_FEED,
    RUN_TIME,
    SECOND_RUN_TIME,
    STORE_FOLDER,
    fingerprint_input,
    land_input,
    open_warehouse,
    read_downloads,
)
from starmill.schemas import RAW_REVIEWS_SCHEMA
from starmill.sources.inputs import read_input
from starmill.sources.landing import (
    fingerprint_files,
    fingerprint_lines,
    land_downloads,
    filter_lines_by_downloads,
    compressed_size,
)
from starmill.sources.review_json import (
    IMAGE_KEYS,
    parse_valid_lines,
    has_unstorable_time,
    unnest_images,
)
from starmill.storage.scratch import ScratchScope, materialize
from starmill.storage.warehouse import Warehouse


def file_fingerprints(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash every download, and archive each version as a gzip file under its versioned name."""
    warehouse = Warehouse(spark, output_dir)
    downloads = fingerprint_input(warehouse, input_dir)
    arrivals.archive(warehouse, downloads)
    archive_name = versioned_name(F.col("file_name"), F.col("file_hash")).alias(
        "versioned_name"
    )
    return downloads.select("download_id", "file_hash", "byte_count", archive_name)


def file_change_detect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each download differs from earlier content at its URL, and whether it is already known."""
    downloads = fingerprint_lines(*read_downloads(spark, input_dir))
    return ledger.detect_changes(downloads, read_input(spark, input_dir, "file_ledger"))


def file_version_needed(
    spark: SparkSession, input_dir: str, store_folder: str = STORE_FOLDER
) -> DataFrame:
    """Flag downloads with no ledger entry for their content hash and storage path."""
    downloads = fingerprint_lines(*read_downloads(spark, input_dir))
    return ledger.flag_missing_versions(
        downloads, read_input(spark, input_dir, "file_ledger"), store_folder
    )


def track_file_versions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_folder: str = STORE_FOLDER,
) -> DataFrame:
    """Record each new file version as pending, and return the ledger."""
    warehouse = open_warehouse(spark, input_dir, output_dir, "file_ledger")
    ledger.record_versions(
        warehouse.ledger,
        fingerprint_lines(*read_downloads(spark, input_dir)),
        store_folder,
    )
    return warehouse.ledger.read()


def ledger_pending_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List pending file versions with their category, in load order."""
    return ledger.build_load_queue(read_input(spark, input_dir, "file_ledger"))


def ledger_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per category which pending versions are ready to load, which are blocked, and why."""
    ledger_entries, (downloads, lines) = read_input(
        spark, input_dir, "file_ledger"
    ), read_downloads(spark, input_dir)
    pending = materialize(
        arrivals.find_pending_downloads(ledger_entries, downloads, lines)
    )
    return ledger.summarize_backlog(
        ledger_entries,
        pending,
        validation.find_rejected_downloads(
            pending, filter_lines_by_downloads(pending, lines)
        ),
    )


def rejected_file_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the downloads that a load would reject, each with its first invalid line and the reason."""
    return validation.find_rejected_downloads(*read_downloads(spark, input_dir))


def read_review_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse landed files into typed rows, rejecting and reporting any file with an invalid line.

    Lines with an out-of-range timestamp are recorded in ``unstorable_times`` and kept with a null review time.
    """
    warehouse = Warehouse(spark, output_dir)
    landed = land_input(warehouse, input_dir).select(*validation.FILE_COLUMNS, "parts")
    parsed = warehouse.table("parsed_lines").replace(validation.parse_files(landed))
    reviews = validation.accepted_lines(
        parsed, loading.record_rejections(warehouse, parsed)
    )
    out_of_range_times = parsed.filter(has_unstorable_time()).select(
        *validation.FILE_COLUMNS, "line_no", "unix_review_time"
    )
    warehouse.table("unstorable_times").replace(out_of_range_times)
    return reviews.withColumn("_source_file", F.col("file_name")).drop(
        "file_name", "source_url"
    )


def quarantine_bad_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all lines into accepted and quarantine tables, and return the quarantined lines."""
    warehouse = Warehouse(spark, output_dir)
    accepted_table = warehouse.table("accepted_lines")
    quarantine_table = warehouse.table("quarantined_lines")
    validation.quarantine_lines(
        ensure_parallelism(read_input(spark, input_dir, "review_lines")),
        accepted_table,
        quarantine_table,
    )
    return quarantine_table.read()


def ingest_review_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fingerprint, record, validate and load the landed files, and report each download's outcome."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", "file_ledger"
    )
    downloads = fingerprint_input(warehouse, input_dir)
    return loading.get_download_outcomes(
        downloads, loading.ingest(warehouse, downloads, run_time)
    )


def load_pending_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the ledger's pending files, deduplicating by user and category, and return the inserted rows."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", "file_ledger"
    )
    with ScratchScope(spark) as scratch:
        inserted = loading.load_pending(
            warehouse,
            run_time,
            downloads=_land_pending_downloads(warehouse, input_dir, scratch),
        ).added
    return inserted.select(
        "category",
        *(
            name
            for name in StructType.fromDDL(RAW_REVIEWS_SCHEMA).names
            if name != "category"
        ),
    )


def load_resume_after_stop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a load interrupted before the ledger update, restart it, and report the stored counts."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", "file_ledger"
    )
    with ScratchScope(spark) as scratch:
        if (
            landed := _land_pending_downloads(warehouse, input_dir, scratch)
        ) is not None:
            arrivals.archive(warehouse, landed)
    for batch in islice(
        loading.batch_by_size(loading.get_pending_files(warehouse), ledger.LOAD_ORDER),
        1,
    ):
        loading.load_files(warehouse, batch, ledger.LOAD_ORDER, run_time)

    reopened_warehouse = Warehouse(spark, warehouse.root)
    loading.load_pending(reopened_warehouse, run_time)
    return loading.get_load_status(reopened_warehouse)


def load_archived_backlog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = SECOND_RUN_TIME,
) -> DataFrame:
    """Archive both download feeds, then load the backlog from the archive, simulating a restart midway.

    Returns each previously pending version in load order, with its outcome and inserted row count.
    """
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", "file_ledger"
    )
    for feed in LINE_TABLES_BY_FEED:
        with ScratchScope(spark) as scratch:
            landed = scratch.keep(
                land_downloads(
                    *read_downloads(spark, input_dir, feed), scratch.folder()
                )
            )
            arrivals.archive_and_record(
                warehouse, scratch.keep(fingerprint_files(landed))
            )
    queue = ledger.build_load_queue(warehouse.ledger.read()).drop("file_path")
    pending_files = loading.get_pending_files(warehouse)

    half_backlog_bytes = (
        pending_files.agg(F.sum(compressed_size())).first()[0] or 0
    ) // 2 + 1
    next(
        loading.load_batches(
            warehouse,
            pending_files,
            run_time,
            group_bytes=min(half_backlog_bytes, loading.LOAD_BATCH_BYTES),
        ),
        None,
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    rejected = loading.load_pending(reopened_warehouse, run_time).rejected
    combined_result = loading.LoadResult(
        pending_files, rejected, reopened_warehouse.raw.read(adopted=False)
    )
    return loading.with_version_outcomes(queue, combined_result, "no_download")


def load_by_review_key(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    key: Sequence[str] = loading.REVIEW_KEY,
) -> DataFrame:
    """Load valid lines from all downloads, deduplicating on a key that allows multiple reviews per user."""
    warehouse = open_warehouse(spark, input_dir, output_dir, "raw_reviews")
    downloads, lines = read_downloads(spark, input_dir)
    reviews = spread_join(
        parse_valid_lines(ensure_parallelism(lines)),
        downloads,
        ["download_id"],
        ["line_no"],
        sized_by=lines,
    )
    inserted = loading.append_new_reviews(
        warehouse.raw, reviews, downloads, ledger.DOWNLOAD_ORDER, run_time, key
    )
    return inserted.select(
        "download_id", "line_no", *loading.REVIEW_KEY, "overall_rating", "helpful_vote"
    )


def file_version_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the reviews added, removed, edited and unchanged since the previous download of each URL."""
    return profiling.diff_versions(*read_downloads(spark, input_dir))


def json_key_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report schema drift: how often each JSON key is populated, null or missing, and whether it is declared."""
    return profiling.profile_json_keys(
        ensure_parallelism(read_input(spark, input_dir, "review_lines"))
    )


def review_images_unnest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode review images into one typed row per image."""
    raw = read_input(spark, input_dir, "raw_reviews")
    images = unnest_images(raw.select("category", "review_id", "asin", "images"))
    return images.select("category", "review_id", "image_no", "asin", *IMAGE_KEYS)


def _land_pending_downloads(
    warehouse: Warehouse, input_dir: str, scratch: ScratchScope
) -> DataFrame | None:
    """Land one download per pending version. Return None without reading the downloads if none is pending."""
    ledger_entries = warehouse.ledger.read()
    if ledger.get_pending_versions(ledger_entries).isEmpty():
        return None
    downloads, lines = read_downloads(warehouse.spark, input_dir)
    pending = scratch.keep(
        arrivals.find_pending_downloads(ledger_entries, downloads, lines)
    )
    return scratch.keep(land_downloads(pending, lines, scratch.folder()))
