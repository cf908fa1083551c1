"""Dimensions and marts updated incrementally from a stream of reviews.

The dimensions and monthly ratings are streaming aggregates. Spark partially aggregates each batch before
the shuffle, so a hot key shuffles one row per task, and cost scales with batch size rather than table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.times import epoch_micros, from_epoch_micros, month_start
from starmill.models.mart_refresh import is_at_or_after_watermark
from starmill.models.product_mart import (
    TOTAL_AGGREGATIONS,
    build_incremental_mart,
    mean_rating,
    aggregate_monthly_totals,
    filter_affected_products,
)
from starmill.models.products import build_product_dimension
from starmill.models.reviewers import aggregate_reviewer_activity
from starmill.schemas import REVIEWER_KEY
from starmill.storage.scratch import ScratchScope
from starmill.storage.table import Table
from starmill.streaming.runner import for_each_batch, is_batch_committed, upsert_changes

# Spark does not prune columns across foreachBatch, so streams that use it select their columns explicitly.
RECEIVED_COLUMNS = (
    "category",
    "review_id",
    "product_id",
    "overall_rating",
    "helpful_vote",
    "review_time",
    "_loaded_at",
)
MART_INPUT_COLUMNS = (
    *RECEIVED_COLUMNS,
    "parent_asin",
    "review_length",
    "review_month",
    "sentiment",
)

# Running totals per product, so that a product can be refreshed without rescanning its reviews.
PRODUCT_TOTALS_SCHEMA = """
    product_id string, review_count bigint, rating_sum double, rating_count bigint,
    total_helpful_votes bigint, last_review_date timestamp_ntz
"""


def maintain_products(staged_df: DataFrame, dimension: Table) -> DataStreamWriter:
    """Incrementally update the product dimension. The latest load takes precedence regardless of arrival order."""
    return upsert_changes(build_product_dimension(staged_df), dimension)


def maintain_reviewers(reviews_df: DataFrame, dimension: Table) -> DataStreamWriter:
    """Incrementally update the reviewer dimension, with exact distinct product counts.

    Structured Streaming does not support exact distinct counts, so reviewer-product pairs are deduplicated
    and then counted. State holds one small entry per pair instead of a growing set.
    """
    distinct_pairs_df = reviews_df.select(*REVIEWER_KEY, "product_id").dropDuplicates()
    combined_df = reviews_df.drop("product_id").unionByName(
        distinct_pairs_df, allowMissingColumns=True
    )
    return upsert_changes(
        aggregate_reviewer_activity(combined_df, F.count("product_id")), dimension
    )


def maintain_monthly_ratings(reviews_df: DataFrame, ratings: Table) -> DataStreamWriter:
    """Incrementally update each product's monthly rating and sentiment, with no cutoff for late data."""
    monthly_metrics_df = aggregate_monthly_totals(reviews_df).select(
        "product_id",
        "review_month",
        "review_count",
        mean_rating().alias("monthly_avg_rating"),
        "positive_reviews",
        "negative_reviews",
    )
    return upsert_changes(monthly_metrics_df, ratings)


def maintain_mart(reviews_df: DataFrame, mart: Table) -> DataStreamWriter:
    """Incrementally update the product mart to match a full rebuild, regardless of arrival order.

    Each batch is merged into the affected products' stored totals, so earlier reviews are never
    rescanned and the mart is the only state. Commits record the batch ID to prevent double counting.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(mart, batch_id):
            return
        existing_df = filter_affected_products(mart.read(), batch_df)
        existing_products_df = existing_df.select(
            "product_id", F.col("product_category").alias("category"), "_loaded_at"
        )
        products_df = build_product_dimension(
            batch_df.unionByName(existing_products_df, allowMissingColumns=True)
        )
        mart.upsert(
            build_incremental_mart(batch_df, products_df, existing_df),
            batch_id=batch_id,
        )

    mart.create_like(
        build_incremental_mart(reviews_df, build_product_dimension(reviews_df))
    )
    return for_each_batch(reviews_df.select(*MART_INPUT_COLUMNS), mart, process_batch)


def maintain_mart_by_watermark(
    reviews_df: DataFrame, received: Table, totals: Table, mart: Table
) -> DataStreamWriter:
    """For each load month, refresh the products with reviews dated at or after the mart's high-water mark.

    If the mart is empty when a month starts, all of that month's products are added. Every review is stored
    in ``received`` and added to ``totals``, which uses ``PRODUCT_TOTALS_SCHEMA``, so a late review is counted
    once an on-time review refreshes its product. The result is the same whether a batch spans several months
    or continues the latest one. Loads from an already closed month count towards the current one.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(received, batch_id):
            received.append(batch_df, batch_id=batch_id)
        with ScratchScope(mart.spark) as scratch:
            batch_totals_df, metrics = scratch.keep_measured(
                _aggregate_by_load_month(batch_df), months=F.collect_set("month")
            )
            for month in sorted(metrics["months"]):
                month_totals_df, step = batch_totals_df.filter(
                    F.col("month") == month
                ).drop("month"), [batch_id, month]
                if totals.notes.get("step", []) < step:
                    grouped_totals = (
                        filter_affected_products(totals.read(), month_totals_df)
                        .unionByName(month_totals_df)
                        .groupBy("product_id")
                    )
                    totals.upsert(
                        grouped_totals.agg(
                            *(
                                TOTAL_AGGREGATIONS[name](name).alias(name)
                                for name in month_totals_df.columns[1:]
                            )
                        ),
                        step=step,
                    )
                if mart.notes.get("step", []) < step:
                    _refresh_month(mart, totals.read(), month_totals_df, step)

    mart.create_like(_build_mart_rows(totals.read(), None))
    return for_each_batch(reviews_df.select(*RECEIVED_COLUMNS), mart, process_batch)


def _aggregate_by_load_month(reviews_df: DataFrame) -> DataFrame:
    totals_df = reviews_df.groupBy(
        "product_id", month_start(F.col("_loaded_at")).alias("month")
    ).agg(
        F.count("*").alias("review_count"),
        F.sum("overall_rating").alias("rating_sum"),
        F.count("overall_rating").alias("rating_count"),
        F.sum("helpful_vote").alias("total_helpful_votes"),
        F.max("review_time").alias("last_review_date"),
    )
    return totals_df.withColumn("month", epoch_micros(F.col("month")))


def _refresh_month(
    mart: Table, totals_df: DataFrame, month_totals_df: DataFrame, step: list[int]
) -> None:
    """Refresh the mart for one load month. All its batches use the month-start state saved in commit metadata."""
    start_state = mart.notes.get("began")
    if not start_state or start_state["month"] < step[1]:
        start_state = {
            "month": step[1],
            "mark": mart.high_water_mark,
            "empty": mart.is_empty(),
        }
        already_refreshed_df = month_totals_df.limit(0)
    else:
        already_refreshed_df = filter_affected_products(
            mart.read().filter(
                F.col("refreshed_month") == from_epoch_micros(start_state["month"])
            ),
            month_totals_df,
        )
    on_time_df = (
        month_totals_df
        if start_state["empty"]
        else month_totals_df.filter(
            is_at_or_after_watermark(start_state["mark"], "last_review_date")
        )
    )
    refresh_keys_df = on_time_df.select("product_id").union(
        already_refreshed_df.select("product_id")
    )
    mart.upsert(
        _build_mart_rows(
            filter_affected_products(totals_df, refresh_keys_df), start_state["month"]
        ),
        step=step,
        began=start_state,
    )


def _build_mart_rows(totals_df: DataFrame, month: int | None) -> DataFrame:
    derived_columns = {
        "avg_rating": mean_rating(),
        "refreshed_month": from_epoch_micros(month),
    }
    return totals_df.withColumns(derived_columns).drop("rating_sum", "rating_count")
