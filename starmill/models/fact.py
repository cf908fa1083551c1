"""The review fact table: all staged reviews whose product exists in the product dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.classes import sentiment
from starmill.functions.times import month_start
from starmill.operators.joins import (
    fits_broadcast,
    spread_join,
    materialize_unless_broadcastable,
)

FACT_COLUMNS = (
    "review_id",
    "product_id",
    "reviewer_id",
    "reviewer_name",
    "overall_rating",
    "review_time",
    "helpful_vote",
    "verified_purchase",
    "review_length",
    "is_helpful",
    "product_category",
    "_loaded_at",
    "sentiment",
    "review_month",
)


def select_product_reviews(staged: DataFrame) -> DataFrame:
    """Return the fact rows before the product category lookup.

    Any function that takes ``reviews`` accepts these rows in place of the stored fact, and they need no join.
    """
    return staged.filter(F.col("product_id").isNotNull()).withColumns(
        {
            "sentiment": sentiment(F.col("overall_rating")),
            "review_month": month_start(F.col("review_time")),
        }
    )


def build_review_fact(
    staged: DataFrame, products: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build the fact plus the staged ``extra_columns``, using the product's category rather than the review's.

    If the dimension is too large to broadcast, the lookup is limited to products that recategorize or
    drop a review. The reviews are shuffled only if that reduced lookup is still too large to broadcast.
    """
    reviews = select_product_reviews(staged)
    categories = products.select("product_id", "product_category")
    if fits_broadcast(categories):
        return spread_join(reviews, categories, ["product_id"], ["review_id"]).select(
            *FACT_COLUMNS, *extra_columns
        )
    overrides = materialize_unless_broadcastable(
        _find_recategorized_or_unknown_products(reviews, categories)
    )
    joined = spread_join(reviews, overrides, ["product_id"], ["review_id"], "left")
    is_unchanged = F.col("_known").isNull()
    category = F.when(is_unchanged, F.col("category")).otherwise(
        F.col("product_category")
    )
    categorized = joined.filter(is_unchanged | F.col("_known")).withColumn(
        "product_category", category
    )
    return categorized.select(*FACT_COLUMNS, *extra_columns)


def _find_recategorized_or_unknown_products(
    reviews: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find products that have a review in another category or are missing from ``categories`` (``_known`` is false)."""
    listings = reviews.select("product_id", "category").distinct()
    joined = listings.join(
        categories.withColumn("_known", F.lit(True)), "product_id", "left"
    ).fillna({"_known": False})
    is_recategorized = ~F.col("category").eqNullSafe(F.col("product_category"))
    return (
        joined.filter(is_recategorized | ~F.col("_known")).drop("category").distinct()
    )
