"""Strict JSON parsing that accepts exactly one well-formed value.

``from_json`` stops after the first value and ignores trailing content, so two concatenated lines
would parse as one. Here the text is parsed as the first element of a pair whose second element
is a sentinel. The sentinel is the text's own hash, so the input cannot forge it, and it is
parsed as the second element only if the text was a single value.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.evaluation import with_columns_evaluated_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # An unparseable field would otherwise be null, indistinguishable from a missing one.
    "columnNameOfCorruptRecord": "_unreadable",
    # By default the parser rejects strings longer than 20 million characters and numbers longer than 1,000.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# The pair's key in the wrapper object. It is random so that the input cannot inject a duplicate key.
_PAIR = f"pair_{uuid4().hex}"
_OBJECT_SENTINEL_DELIMITERS = ('{"_end":', "}")
_ARRAY_SENTINEL_DELIMITERS = ("[", "]")


def with_json_record(
    df: DataFrame, output_col: str, text: Column, fields: str
) -> DataFrame:
    """Parse the JSON object in ``text`` into ``output_col`` as a struct of ``fields``, or null if invalid."""
    value_type = f"struct<{fields}, _end: string>"
    return _with_json_value(
        df,
        output_col,
        text,
        value_type,
        _OBJECT_SENTINEL_DELIMITERS,
        lambda sentinel: sentinel["_end"],
    )


def with_json_map(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse the JSON object in ``text`` into ``output_col`` as a map of its top-level keys, or null if invalid."""
    return _with_json_value(
        df,
        output_col,
        text,
        "map<string, string>",
        _OBJECT_SENTINEL_DELIMITERS,
        lambda sentinel: sentinel["_end"],
    )


def with_json_array(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse the JSON array in ``text`` into ``output_col`` as an array of variants, or null if invalid."""
    return _with_json_value(
        df,
        output_col,
        text,
        "array<variant>",
        _ARRAY_SENTINEL_DELIMITERS,
        lambda sentinel: F.get(sentinel, 0).cast("string"),
    )


def extract_string_field(json_object: Column, key: str) -> Column:
    """Return the last top-level value for ``key``. The input must be a single valid JSON object."""
    return F.from_json(json_object, f"{key} string", _STRICT_JSON_OPTIONS)[key]


def _with_json_value(
    df: DataFrame,
    output_col: str,
    text: Column,
    value_type: str,
    sentinel_delimiters: tuple[str, str],
    extract_sentinel: Callable[[Column], Column],
) -> DataFrame:
    # Keep the last value for duplicate keys. Otherwise a variant containing them is silently read as missing.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text).cast("string")
    opening, closing = sentinel_delimiters
    wrapped_json = F.concat(
        F.lit(f'{{"{_PAIR}":['),
        text,
        F.lit("," + opening),
        sentinel,
        F.lit(closing + "]}"),
    )
    schema = f"{_PAIR} array<{value_type}>, _unreadable string"
    parsed_df = with_columns_evaluated_once(
        df, {"_pair": F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)}
    )
    pair = F.col("_pair")[_PAIR]
    is_single_value = (
        F.col("_pair._unreadable").isNull()
        & (F.size(pair) == 2)
        & (extract_sentinel(F.get(pair, 1)) == sentinel)
    )
    return with_columns_evaluated_once(
        parsed_df, {output_col: F.when(is_single_value, F.get(pair, 0))}
    ).drop("_pair")
