"""Removal of boilerplate lines that appear on a large fraction of a host's pages.

Boilerplate is detected per host, so a small site's footer is removed while a sentence quoted
once on many sites is kept. Only Spark built-in functions are used.

Lines are counted by hash and partitioned by both host and line, so a large host is not a hot key. The
list collected per host is small: fewer than ``1 / max_ratio`` times its mean number of lines per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.frames import bisect_right, row_hash, unwrap_rows, wrap_rows
from starmill.operators.joins import spread_join, materialize_unless_broadcastable
from starmill.storage.scratch import materialize

MAX_RATIO = 0.02

# On a host with few pages every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 4

_TRIM_CHARS = " \t\r"


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
) -> DataFrame:
    """Return lines on more than ``max_ratio`` of their host's pages as ``host``, ``line_hash``, ``pages``, ``ratio``."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    keyed_df = pages.select(_host_key(host).alias("host"), F.col(text).alias("text"))
    host_counts_df = materialize_unless_broadcastable(
        keyed_df.groupBy("host").agg(F.count("*").alias("host_pages"))
    )
    hashes = F.array_remove(
        F.transform(F.split("text", "\n"), _line_hash), _line_hash(F.lit(""))
    )
    lines_df = keyed_df.select(
        "host", F.explode(F.array_distinct(hashes)).alias("line_hash")
    )
    repeated_df = (
        lines_df.groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    line_stats_df = spread_join(
        repeated_df, host_counts_df, ["host"], ["line_hash"], sized_by=keyed_df
    )
    ratio = F.col("pages") / F.col("host_pages")
    return line_stats_df.filter(ratio > max_ratio).select(
        "host", "line_hash", "pages", ratio.alias("ratio")
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    text: str = "text",
) -> DataFrame:
    """Remove each host's boilerplate lines from its pages, adding or replacing ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    A line is counted once per page, but all its occurrences are removed. Blank lines and lines exactly
    at ``max_ratio`` are always kept. Every row counts as a page, including duplicates and rows without
    text; pages with a null or empty host form one group. Null text stays null and has no lines, and a
    page with all its lines removed is kept with empty text. Pages are never truncated, other
    columns are preserved regardless of name, and empty input yields no rows.
    """
    boilerplate_df = find_boilerplate_lines(pages, host, max_ratio, min_pages, text)
    per_host_df = materialize(
        boilerplate_df.groupBy("host").agg(
            F.sort_array(F.collect_list("line_hash")).alias("boilerplate")
        )
    )
    wrapped_df = wrap_rows(pages, host=_host_key(host), spread=row_hash())
    joined_df = spread_join(wrapped_df, per_host_df, ["host"], ["spread"], "left")
    split_df = joined_df.withColumn("lines", F.split(F.col("row")[text], "\n"))
    cleaned_df = split_df.withColumn(
        "kept",
        F.filter("lines", lambda line: ~_is_boilerplate(line, F.col("boilerplate"))),
    )
    n_lines, n_kept = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("bigint")
        for name in ("lines", "kept")
    )
    return unwrap_rows(
        cleaned_df,
        {
            text: F.array_join("kept", "\n"),
            "n_lines": n_lines,
            "n_dropped": n_lines - n_kept,
        },
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _host_key(host: Column | str) -> Column:
    return F.concat_ws("", host)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _is_boilerplate(line: Column, hashes: Column) -> Column:
    """Check whether the line's hash is in the sorted ``hashes``. The one-element array avoids recomputing it."""
    return F.exists(
        F.array(_line_hash(line)),
        lambda line_hash: line_hash.eqNullSafe(
            F.get(hashes, bisect_right(hashes, line_hash) - 1)
        ),
    )
