"""Validate JSON review lines and parse them into typed columns."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import from_epoch_millis
from starmill.operators.evaluation import with_columns_evaluated_once
from starmill.sources.strict_json import (
    extract_string_field,
    with_json_array,
    with_json_record,
)

# The declared keys of a review line. Text keys accept any value as its JSON text. The others are
# read as variants, which distinguish a missing key from a null and a quoted number from a number.
TEXT_KEYS = ("user_id", "asin", "parent_asin", "reviewer_name", "text", "title")
TYPED_KEYS = ("rating", "timestamp", "helpful_vote", "verified_purchase", "images")
DECLARED_KEYS = TEXT_KEYS + TYPED_KEYS
LINE_FIELDS = ", ".join(
    f"{key}: {'string' if key in TEXT_KEYS else 'variant'}" for key in DECLARED_KEYS
)

# Default JSON values for missing keys. An explicit null stays null.
DEFAULTS = {"helpful_vote": "0", "verified_purchase": "false", "images": "[]"}

IMAGE_KEYS = ("small_image_url", "large_image_url", "attachment_type")

WHOLE_KEYS = ("timestamp", "helpful_vote")

# In well-formed JSON, captures the text up to the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
# Captures a JSON number's sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A(-?)(\d+)(?:\.(\d+))?(?:[eE]([-+]?\d+))?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed review columns, and add a validation failure ``reason``.

    The reason is null for a valid line. Otherwise it is the first match among ``malformed``
    (not exactly one JSON object), ``no_user_id`` and ``wrong_type``.
    """
    record = F.col("_record")
    json_exprs = {
        f"_{key}": F.coalesce(F.to_json(record[key]), F.lit(DEFAULTS.get(key)))
        for key in TYPED_KEYS
    }
    json_exprs |= {
        f"_{key}": _raw_json_text(key, record[key], json_exprs[f"_{key}"])
        for key in WHOLE_KEYS
    }
    parsed_df = with_columns_evaluated_once(
        with_json_record(lines, "_record", F.col("line_text"), LINE_FIELDS), json_exprs
    )

    raw_values = {
        "overall_rating": _nullify_json_null("_rating"),
        "unix_review_time": _nullify_json_null("_timestamp"),
        "helpful_vote": _nullify_json_null("_helpful_vote"),
        "verified_purchase": _nullify_json_null("_verified_purchase"),
    }
    typed_df = parsed_df.withColumns(
        {
            "overall_rating": raw_values["overall_rating"].try_cast("double"),
            "unix_review_time": _parse_integer(
                raw_values["unix_review_time"], "bigint"
            ),
            "helpful_vote": _parse_integer(raw_values["helpful_vote"], "int"),
            "verified_purchase": _parse_boolean(raw_values["verified_purchase"]),
        }
    )
    has_type_mismatch = reduce(
        or_,
        (text.isNotNull() & F.col(name).isNull() for name, text in raw_values.items()),
    )
    reason = (
        F.when(record.isNull(), "malformed")
        .when(record["user_id"].isNull(), "no_user_id")
        .when(has_type_mismatch, "wrong_type")
    )
    return typed_df.select(
        *lines.columns,
        *(
            record[key].alias(key)
            for key in ("asin", "parent_asin", "user_id", "reviewer_name")
        ),
        record["text"].alias("review_text"),
        "overall_rating",
        record["title"].alias("summary"),
        "unix_review_time",
        from_epoch_millis(F.col("unix_review_time")).alias("review_time"),
        "helpful_vote",
        "verified_purchase",
        F.col("_images").alias("images"),
        reason.alias("reason"),
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed reviews, dropping invalid lines individually."""
    return (
        parse_lines(lines).filter(F.col("reason").isNull()).drop("line_text", "reason")
    )


def has_unstorable_time() -> Column:
    """Return whether a row's source timestamp is out of range for ``review_time``, leaving it null."""
    return (
        F.col("unix_review_time").isNotNull()
        & from_epoch_millis(F.col("unix_review_time")).isNull()
    )


def unnest_images(df: DataFrame) -> DataFrame:
    """Explode the ``images`` JSON array into one row per attachment, with a 1-based ``image_no``."""
    parsed_df = with_json_array(
        df.filter(F.col("images") != "[]"), "_images", F.col("images")
    )
    passthrough_cols = [name for name in df.columns if name != "images"]
    return parsed_df.select(
        *passthrough_cols, F.posexplode("_images").alias("_index", "_image")
    ).select(
        *passthrough_cols,
        (F.col("_index") + 1).alias("image_no"),
        *(
            F.try_variant_get("_image", f"$.{key}", "string").alias(key)
            for key in IMAGE_KEYS
        ),
    )


def _nullify_json_null(json_column: str) -> Column:
    return F.when(F.col(json_column) != "null", F.col(json_column))


def _raw_json_text(key: str, value: Column, json_text: Column) -> Column:
    """Return the value's JSON text. Numbers parsed as doubles are re-read from the line to avoid precision loss."""
    quoted_json = F.regexp_replace("line_text", _NEXT_NUMBER_PATTERN, '$1"$2"')
    return F.when(
        F.schema_of_variant(value) == "DOUBLE", extract_string_field(quoted_json, key)
    ).otherwise(json_text)


def _parse_integer(json_text: Column, integer_type: str) -> Column:
    """Parse an exact integer in any notation (1000, 1000.0 or 1e3). Return null if non-integral or out of range."""
    # The lambda keeps the rare case out of codegen, which would otherwise exceed the JVM's method size limit.
    normalized_text = F.get(F.transform(F.array(json_text), _normalize_number_text), 0)
    return F.coalesce(
        json_text.try_cast(integer_type), normalized_text.try_cast(integer_type)
    )


def _normalize_number_text(json_text: Column) -> Column:
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(json_text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    trailing_zeros = (
        F.when(exponent == "", 0).otherwise(exponent.try_cast("double"))
        + F.length(integer_part)
        - F.length(digits)
    )
    integer_text = F.when(
        trailing_zeros.between(0, len(str(2**63))),
        F.concat(sign, digits, F.repeat(F.lit("0"), trailing_zeros.cast("int"))),
    )
    return F.when((integer_part != "") & (digits == ""), "0").otherwise(integer_text)


def _parse_boolean(json_text: Column) -> Column:
    return F.when(json_text.isin("true", "false"), json_text == "true")
