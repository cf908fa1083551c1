"""The product dimension and its history. A product's attributes come from its most recent load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.times import EPOCH, timestamp_literal
from starmill.operators.joins import fits_broadcast, apply_bloom_filter, null_safe_join


def latest_listing() -> Column:
    """Aggregate staged rows to the latest listing's ``product_category``, ``parent_asin`` and ``_loaded_at``.

    Ties on load time are broken by the smallest category, then the smallest parent with nulls last. The
    result is the minimum of a struct, so partial results can be merged with ``min``: before a shuffle,
    in streaming state or from stored rows.
    """
    return F.min(_listing_sort_key("category"))


def build_product_dimension(staged: DataFrame) -> DataFrame:
    """Build one row per product id, including the null id. ``staged`` may be a streaming DataFrame."""
    if not staged.isStreaming:
        # min over a struct forces a sort aggregate, so first reduce reviews to listings with a hash aggregate.
        staged = staged.groupBy("product_id", "category", "parent_asin").agg(
            F.max("_loaded_at").alias("_loaded_at")
        )
    listings = staged.groupBy("product_id").agg(latest_listing().alias("listing"))
    return listings.select(
        "product_id",
        "listing.parent_asin",
        "listing.product_category",
        "listing._loaded_at",
    )


def get_listing_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` dimension rows that add a new product or supersede its ``existing`` listing."""
    sort_key = _listing_sort_key("product_category")
    existing = (
        existing
        if fits_broadcast(existing)
        else apply_bloom_filter(existing, incoming.select("product_id"))
    )
    joined = null_safe_join(
        incoming,
        existing.select("product_id", sort_key.alias("rival")),
        ["product_id"],
        "left",
    )
    return joined.filter(F.col("rival").isNull() | (sort_key < F.col("rival"))).drop(
        "rival"
    )


def build_product_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's category and parent. Current rows have a null ``valid_to``.

    Reviews are pre-aggregated to one row per product and load, so the windows run over loads, not reviews.
    """
    loads = (
        staged.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", F.col("_loaded_at").alias("valid_from"))
        .agg(latest_listing().alias("listing"))
    )
    attributes = F.struct("listing.product_category", "listing.parent_asin")
    history_window = Window.partitionBy("product_id").orderBy("valid_from")
    changes = loads.withColumn(
        "changed", ~attributes.eqNullSafe(F.lag(attributes).over(history_window))
    ).filter("changed")
    return changes.select(
        "product_id",
        "valid_from",
        F.lead("valid_from").over(history_window).alias("valid_to"),
        "listing.product_category",
        "listing.parent_asin",
    )


def _listing_sort_key(category_column: str) -> Column:
    return F.struct(
        (timestamp_literal(EPOCH) - F.col("_loaded_at")).alias("age"),
        F.col(category_column).alias("product_category"),
        F.col("parent_asin").isNull().alias("lacks_parent"),
        "parent_asin",
        "_loaded_at",
    )
