"""Staging layer: renames raw columns to business names and adds review length, helpfulness and keyword flags.

The columns are SQL expressions, so batch DataFrames, streams and catalog views share one definition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.quoting import quote_name, quote_text
from starmill.schemas import LOAD_NUMBER_COLUMN
from starmill.settings import KEYWORD_FLAGS

# The columns of every staging view, in order.
STAGED_COLUMNS = (
    "review_id",
    "asin AS product_id",
    "parent_asin",
    "user_id AS reviewer_id",
    "reviewer_name",
    "review_text",
    "overall_rating",
    "summary AS review_title",
    "review_time",
    "helpful_vote",
    "verified_purchase",
    "images",
    "_loaded_at",
    "_source_file",
    "char_length(review_text) AS review_length",
    "(helpful_vote > 0) IS TRUE AS is_helpful",
)

VIEW_PREFIX = "stg_"

KeywordFlags = Mapping[str, Mapping[str, str]]


def build_keyword_predicate(keyword: str) -> str:
    """Build a case-insensitive SQL predicate for ``keyword`` in the review text. It never evaluates to null."""
    return f"contains(lower(review_text), {quote_text(keyword.lower())}) IS TRUE"


def stage_reviews(raw: DataFrame) -> DataFrame:
    """Stage all categories in one scan, with lineage columns instead of keyword flags."""
    return raw.selectExpr(*STAGED_COLUMNS, *get_lineage_columns(raw))


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the lineage columns in ``df``: the source category and, for warehouse-loaded rows, the load number."""
    return [name for name in ("category", LOAD_NUMBER_COLUMN) if name in df.columns]


def with_staged_columns(raw: DataFrame) -> DataFrame:
    """Add the renamed and derived staging columns to the raw rows, so that one scan serves both layers."""
    return raw.selectExpr(
        "*", *(column for column in STAGED_COLUMNS if column not in raw.columns)
    )


def stage_category(
    raw: DataFrame, category: str, flags: KeywordFlags = KEYWORD_FLAGS
) -> DataFrame:
    """Stage the rows of one category, including that category's keyword flags."""
    return raw.filter(F.col("category") == category).selectExpr(
        *_build_select_expressions(category, flags)
    )


def build_staging_query(
    raw_query: str, category: str, flags: KeywordFlags = KEYWORD_FLAGS
) -> str:
    """Build the SQL equivalent of ``stage_category`` for a view over ``raw_query``."""
    columns = ", ".join(_build_select_expressions(category, flags))
    return (
        f"SELECT {columns} FROM ({raw_query}) WHERE category = {quote_text(category)}"
    )


def _build_select_expressions(category: str, flags: KeywordFlags) -> list[str]:
    category_flags = flags.get(category, {}).items()
    return [
        *STAGED_COLUMNS,
        *(
            f"{build_keyword_predicate(keyword)} AS {quote_name(flag)}"
            for flag, keyword in category_flags
        ),
    ]
