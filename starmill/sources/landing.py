"""Downloads as gzip JSON-lines files in a landing folder.

*Landed downloads* are rows with the columns of ``file_downloads`` plus ``parts``: the files that
hold the content, in order, each with its ``first_line``, ``path``, packed ``size`` and, in the
archive, ``offset``. A file that was dropped into a folder is a download of one part. A download that
is landed from rows is cut into parts, so that a very large one is packed and read by many tasks.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.file_names import (
    has_version_prefix,
    strip_version_prefix,
    safe_file_name,
    versioned_name,
)
from starmill.functions.times import from_epoch_millis
from starmill.operators.joins import fits_broadcast, spread_join
from starmill.sources import gzip_tasks
from starmill.sources.inputs import NO_FILE_AGE_LIMIT_OPTIONS, BYTES_PER_BATCH
from starmill.storage.locations import Location
from starmill.storage.scratch import ScratchScope, materialize
from starmill.storage.task_files import list_files_recursive

# Maximum lines per landed part, and maximum lines of one download to sort in a single task.
LINES_PER_PART = 50_000
MAX_LINES_TO_SORT = 1_000_000

# Maximum file name length that file systems allow.
MAX_NAME_BYTES = 255

# Target compressed bytes per task. Gzip is not splittable, so the lines of a larger file
# are repartitioned before parsing.
PACKED_BYTES_PER_TASK = 64 * 1024**2

EMPTY_DIGEST = {
    "file_hash": hashlib.md5(usedforsecurity=False).hexdigest(),
    "byte_count": 0,
    "line_count": 0,
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_OPTIONS = {"pathGlobFilter": "*.gz", "recursiveFileLookup": "true"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``.gz`` files under a folder as landed downloads, using modification time as the download time."""
    return _as_downloads(
        spark.read.load(folder, "binaryFile", _LISTING_SCHEMA, **_LISTING_OPTIONS)
    )


def list_skipped_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of the files that ``list_folder`` skips.

    These are files without a ``.gz`` extension and files that Spark treats as hidden or incomplete: the
    file or subfolder name starts with a dot, or starts with an underscore and contains no ``=``.
    """

    def is_hidden(name: str) -> bool:
        return name.startswith(".") or name.startswith("_") and "=" not in name

    paths = list_files_recursive(Location(spark, folder).uri)
    return [
        path
        for path in paths
        if not path.endswith(".gz") or any(map(is_hidden, path.split("/")))
    ]


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of ``list_folder``. Each file must be fully written, then moved in under a new path."""
    # By default Spark launches one listing task per new file, which takes longer than loading the file.
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
        )
    options = {
        **_LISTING_OPTIONS,
        **NO_FILE_AGE_LIMIT_OPTIONS,
        "maxBytesPerTrigger": BYTES_PER_BATCH,
    }
    return _as_downloads(
        spark.readStream.load(folder, "binaryFile", _LISTING_SCHEMA, **options)
    )


def strip_version_prefixes(landed: DataFrame) -> DataFrame:
    """Strip the version prefix from the names of previously archived files.

    A prefix is stripped only if the content hash starts with it. If there is no ``file_hash`` column,
    hashes are computed for the files whose names appear to have a prefix.
    """
    rename_exprs = {
        "file_name": strip_version_prefix(F.col("file_name"), F.col("file_hash"))
    }
    if "file_hash" in landed.columns:
        return landed.withColumns(rename_exprs)
    is_candidate = has_version_prefix(F.col("file_name"))
    renamed_df = fingerprint_files(landed.filter(is_candidate)).withColumns(
        rename_exprs
    )
    return landed.filter(~is_candidate).unionByName(renamed_df.select(*landed.columns))


def land_downloads(downloads: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Return the landed downloads. Evaluating the result writes their lines to ``folder``, so materialize it."""
    target = Location(downloads.sparkSession, folder)
    target.make_folder()
    written_df = _split_into_parts(_select_binary_lines(downloads, lines)).mapInArrow(
        partial(gzip_tasks.write_parts, folder=target.uri),
        "download_id bigint, first_line bigint, path string, size bigint",
    )
    parts_df = written_df.groupBy("download_id").agg(
        F.sort_array(F.collect_list(_whole_file_part())).alias("parts")
    )
    return downloads.join(parts_df, "download_id", "left").withColumn(
        "parts", F.coalesce("parts", F.array())
    )


def compressed_size() -> Column:
    """Return the total compressed size of a landed download's parts, in bytes."""
    return F.aggregate(
        "parts", F.lit(0).cast("bigint"), lambda total, part: total + part["size"]
    )


def read_lines(landed: DataFrame) -> DataFrame:
    """Expand ``parts`` into one row per line, with ``line_no`` and ``line_text``.

    Only these downloads' files are opened. Invalid UTF-8 or a truncated or corrupt archive produces
    a null ``line_text``, which counts as a bad line instead of failing the job.
    """
    passthrough_cols = [name for name in landed.columns if name != "parts"]
    parts_df = landed.select(*passthrough_cols, F.inline("parts"))
    parts_df, max_part_size = _partition_files_by_size(parts_df, F.col("size"))
    schema = f"{landed.select(*passthrough_cols).schema.toDDL()}, line_no bigint, line binary"
    lines = parts_df.mapInArrow(gzip_tasks.read_parts, schema)
    if max_part_size > PACKED_BYTES_PER_TASK:
        lines = lines.repartition("download_id", _block())
    return lines.withColumn(
        "line_text", F.try_validate_utf8(F.col("line").cast("string"))
    ).drop("line")


def fingerprint_files(landed: DataFrame) -> DataFrame:
    """Add the ``file_hash`` (MD5), ``byte_count`` and ``line_count`` of each download's decompressed content.

    Only the file listing is shuffled. MD5 is inherently sequential, so each download
    streams through a single task.
    """
    schema = f"{landed.schema.toDDL()}, {gzip_tasks.DIGEST_SCHEMA}"
    partitioned_df, _ = _partition_files_by_size(landed, compressed_size())
    return partitioned_df.mapInArrow(gzip_tasks.digest_files, schema)


def fingerprint_lines(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the same columns as ``fingerprint_files`` for downloads whose lines are stored as rows.

    Each download is sorted and hashed in a single task. Oversized downloads are first landed in the
    shared folder, which sorts each part separately so that the single task only has to hash.
    """
    if fits_broadcast(lines):
        return _fingerprint_sorted(downloads, lines)
    with ScratchScope(downloads.sparkSession) as scratch:
        oversized_counts_df = (
            lines.groupBy("download_id")
            .count()
            .filter(F.col("count") > MAX_LINES_TO_SORT)
        )
        oversized_df = scratch.keep(
            downloads.join(oversized_counts_df, "download_id", "left_semi")
        )
        if oversized_df.isEmpty():
            return _fingerprint_sorted(downloads, lines)
        landed = scratch.keep(land_downloads(oversized_df, lines, scratch.folder()))
        hashed_df = materialize(fingerprint_files(landed).drop("parts"))
    return _fingerprint_sorted(
        downloads.join(hashed_df, "download_id", "left_anti"), lines
    ).unionByName(hashed_df)


def archive_path(folder: str, has_name_collision: Column | bool = False) -> Column:
    """Return a file version's archive path: its exact versioned name under ``folder``.

    If that name is invalid on the file system or collides with another version (``has_name_collision``),
    fall back to a name built from the full content hash and a digest of the full file name.
    """
    name = versioned_name(F.col("file_name"), F.col("file_hash"))
    invalid_chars_pattern = r"[/\x00:]" if folder.startswith("hdfs:") else r"[/\x00]"
    needs_fallback = (
        name.rlike(invalid_chars_pattern)
        | (F.octet_length(name) > MAX_NAME_BYTES)
        | has_name_collision
    )
    fallback_name = F.concat_ws("-", "file_hash", safe_file_name(F.col("file_name")))
    return F.concat(
        F.lit(f"{folder}/"), F.when(needs_fallback, fallback_name).otherwise(name)
    )


def archive_files(
    versions: DataFrame, folder: str, has_name_collision: Column | bool = False
) -> DataFrame:
    """Return fingerprinted downloads with ``file_path`` and ``parts`` pointing to their archives in ``folder``.

    Evaluating the result copies each download into one gzip file at its ``archive_path``, so materialize it.
    """
    spark = versions.sparkSession
    target = Location(spark, folder)
    target.make_folder()
    partitioned_df, _ = _partition_files_by_size(
        versions.withColumn("file_path", archive_path(target.uri, has_name_collision)),
        compressed_size(),
    )
    return partitioned_df.mapInArrow(gzip_tasks.join_parts, partitioned_df.schema)


def filter_lines_by_downloads(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that belong to the given downloads."""
    return spread_join(
        lines,
        downloads.select("download_id"),
        ["download_id"],
        ["line_no"],
        "left_semi",
    )


def _fingerprint_sorted(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    partitioned_df = _select_binary_lines(downloads, lines).repartition("download_id")
    digests_df = partitioned_df.sortWithinPartitions(
        "download_id", "line_no"
    ).mapInArrow(
        gzip_tasks.digest_lines, f"download_id bigint, {gzip_tasks.DIGEST_SCHEMA}"
    )
    return downloads.join(digests_df, "download_id", "left").fillna(EMPTY_DIGEST)


def _whole_file_part() -> Column:
    return F.struct(
        "first_line", "path", "size", F.lit(None).cast("bigint").alias("offset")
    )


def _as_downloads(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"first_line": F.lit(1).cast("bigint"), "size": F.col("length")}
    ).select(
        F.xxhash64("path", "modificationTime", "length").alias("download_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("path").alias("source_url"),
        from_epoch_millis(F.unix_millis("modificationTime")).alias("download_time"),
        F.array(_whole_file_part()).alias("parts"),
    )


def _select_binary_lines(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    return filter_lines_by_downloads(downloads, lines).select(
        "download_id", "line_no", F.col("line_text").cast("binary").alias("line")
    )


def _block() -> Column:
    return F.floor(F.col("line_no") / LINES_PER_PART)


def _split_into_parts(lines: DataFrame) -> DataFrame:
    """Split lines into sorted parts. A gap in ``line_no`` starts a new part, so line numbers are preserved."""
    block_window = Window.partitionBy("download_id", "_block").orderBy("line_no")
    is_part_start = (
        ~F.lag("line_no").over(block_window).eqNullSafe(F.col("line_no") - 1)
    )
    return (
        lines.withColumn("_block", _block())
        .withColumn("first_line", F.when(is_part_start, F.col("line_no")))
        .withColumn(
            "first_line",
            F.max("first_line").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .sortWithinPartitions("download_id", "_block", "line_no")
        .select("download_id", "first_line", "line")
    )


def _partition_files_by_size(files: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Repartition a file listing based on total file size, and return it with the largest file size."""
    file_count, total_size, max_size = files.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    target_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        (total_size or 0) // PACKED_BYTES_PER_TASK,
    )
    return files.repartition(max(1, min(file_count, target_partitions))), max_size or 0
