"""Input validation: reject whole files or quarantine individual lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.evaluation import ensure_parallelism
from starmill.operators.joins import spread_join
from starmill.sources.landing import read_lines
from starmill.sources.review_json import parse_lines
from starmill.storage.scratch import ScratchScope
from starmill.storage.table import Table

# Columns included in reports to trace a download back to its source file.
FILE_COLUMNS = ("download_id", "file_name", "source_url")


def parse_files(landed: DataFrame) -> DataFrame:
    """Parse landed downloads into one typed row per line, with a ``reason`` for each invalid line."""
    return parse_lines(read_lines(landed)).drop("line_text")


def summarize_rejections(parsed: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Return one row per download with invalid lines: their count, and the first one's line number and reason."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .groupBy(*FILE_COLUMNS, *extra_group_columns)
        .agg(
            F.count("*").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line"),
            F.min_by("reason", "line_no").alias("reason"),
        )
    )


def find_rejected_downloads(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Run ``summarize_rejections`` on downloads stored as rows, without landing or loading them."""
    parsed = parse_lines(ensure_parallelism(lines))
    file_metadata = downloads.select(*FILE_COLUMNS)
    return summarize_rejections(
        spread_join(parsed, file_metadata, ["download_id"], ["line_no"], sized_by=lines)
    )


def accepted_lines(
    parsed: DataFrame, rejected: DataFrame, join_key: str = "download_id"
) -> DataFrame:
    """Drop all lines that belong to rejected downloads, matching on ``join_key``."""
    return spread_join(
        parsed,
        rejected.select(join_key),
        [join_key],
        ["download_id", "line_no"],
        "left_anti",
    ).drop("reason")


def quarantine_lines(lines: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Overwrite ``accepted`` with the parsed valid lines, and ``quarantine`` with the raw invalid lines and reasons."""
    is_invalid = F.col("reason").isNotNull()
    metadata_columns = [name for name in lines.columns if name != "line_text"]
    with ScratchScope(lines.sparkSession) as scratch:
        parsed = scratch.keep(
            parse_lines(lines).withColumn(
                "line_text", F.when(is_invalid, F.col("line_text"))
            )
        )
        accepted.replace(parsed.filter(~is_invalid).drop("line_text", "reason"))
        quarantine.replace(
            parsed.filter(is_invalid).select(*metadata_columns, "reason", "line_text")
        )
