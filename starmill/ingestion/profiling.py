"""Profile incoming files for schema drift and for record changes between downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.ingestion.ledger import DOWNLOAD_ORDER
from starmill.operators.evaluation import ensure_parallelism
from starmill.operators.joins import spread_join
from starmill.operators.ordering import with_previous
from starmill.sources.literals import create_literal_df
from starmill.sources.review_json import DECLARED_KEYS, parse_valid_lines
from starmill.sources.strict_json import with_json_map
from starmill.storage.scratch import materialize

REVIEW_KEY_COLUMNS = ("user_id", "asin", "unix_review_time")
REVIEW_CONTENT_COLUMNS = ("overall_rating", "summary", "review_text", "helpful_vote")


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the JSON objects in which each observed or declared top-level key is non-null, null or absent."""
    declared_keys = create_literal_df(
        lines.sparkSession,
        ({"json_key": key} for key in DECLARED_KEYS),
        "json_key string, filled boolean",
    )
    counts = materialize(
        _explode_json_keys(lines)
        .unionByName(declared_keys)
        .groupBy("json_key")
        .agg(
            F.count_if("filled").alias("filled_lines"),
            F.count_if(~F.col("filled")).alias("null_lines"),
        )
    )
    total_objects = (
        counts.filter(F.col("json_key").isNull()).select("null_lines").scalar()
    )
    return counts.filter(F.col("json_key").isNotNull()).select(
        "json_key",
        F.col("json_key").isin(*DECLARED_KEYS).alias("declared"),
        "filled_lines",
        "null_lines",
        (
            F.coalesce(total_objects, F.lit(0))
            - F.col("filled_lines")
            - F.col("null_lines")
        ).alias("absent_lines"),
    )


def diff_versions(downloads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the reviews added, removed, edited and unchanged between consecutive downloads of each URL.

    Each line is parsed once and joined to up to two comparisons: as the new side for its own download
    and as the old side for the next one. Review content is hashed to avoid shuffling the full text.
    """
    pairs = with_previous(
        downloads,
        ["source_url"],
        DOWNLOAD_ORDER,
        {"download_id": "previous_download_id"},
    )
    pairs = pairs.filter(F.col("previous_download_id").isNotNull()).select(
        "download_id", "previous_download_id"
    )
    pairs = materialize(pairs)
    comparison_sides = pairs.select(
        F.col("download_id").alias("comparison"),
        F.explode(F.array("download_id", "previous_download_id")).alias("download_id"),
    )
    content_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*REVIEW_CONTENT_COLUMNS)), 256)
    ).alias("content")
    reviews = parse_valid_lines(ensure_parallelism(lines)).select(
        "download_id", "line_no", *REVIEW_KEY_COLUMNS, content_hash
    )
    is_new = F.col("download_id") == F.col("comparison")
    matched = (
        spread_join(
            reviews, comparison_sides, ["download_id"], ["line_no"], sized_by=lines
        )
        .groupBy("comparison", *REVIEW_KEY_COLUMNS)
        .agg(
            F.min_by("content", F.when(is_new, F.col("line_no"))).alias("new"),
            F.min_by("content", F.when(~is_new, F.col("line_no"))).alias("old"),
        )
    )
    new, old = F.col("new"), F.col("old")
    change_conditions = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "edited": new != old,
        "unchanged": new == old,
    }
    counts = matched.groupBy(F.col("comparison").alias("download_id")).agg(
        *(
            F.count_if(condition).alias(change_type)
            for change_type, condition in change_conditions.items()
        )
    )
    return pairs.join(counts, "download_id", "left").fillna(0, list(change_conditions))


def _explode_json_keys(lines: DataFrame) -> DataFrame:
    """Explode each JSON object into one row per key, with ``filled`` marking non-null values.

    Duplicate keys use their last value. Each object also emits a sentinel row with a null key,
    so the objects can be counted in the same pass.
    """
    objects = with_json_map(lines, "members", F.col("line_text")).filter(
        F.col("members").isNotNull()
    )
    keys = F.col("keys")
    key_value_arrays = objects.select(
        F.map_keys("members").alias("keys"), F.map_values("members").alias("values")
    )
    indexed = key_value_arrays.withColumn(
        "no_repeats", F.size(F.array_distinct(keys)) == F.size(keys)
    ).withColumn("index", F.explode(F.sequence(F.lit(0), F.size(keys))))
    key = F.get(keys, "index")
    has_later_duplicate = F.array_contains(
        F.slice(keys, F.col("index") + 2, F.size(keys)), key
    )
    return indexed.filter(
        F.col("no_repeats") | key.isNull() | ~has_later_duplicate
    ).select(
        key.alias("json_key"), F.get("values", "index").isNotNull().alias("filled")
    )
