"""Refresh strategies for the stored product mart, and tools to audit the drift that the cheaper ones cause.

The mart's *high-water mark* (watermark) is its maximum ``last_review_date``.
"""

from __future__ import annotations

from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import (
    epoch_micros,
    from_epoch_micros,
    month_start,
    shift_month,
    timestamp_literal,
)
from starmill.models.increments import (
    follows,
    get_load_watermark,
    filter_unprocessed_loads,
)
from starmill.models.product_mart import (
    build_incremental_mart,
    compute_core_metrics,
    select_mart_columns,
    product_mart,
    compute_product_statistics,
    compute_rating_changes,
    aggregate_review_totals,
    filter_affected_products,
)
from starmill.operators.keyed import deduplicate, aggregate_for_keys
from starmill.schemas import PRODUCT_KEY
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse

# With RefreshStrategy.NEWEST_ONLY, trends look back this many months before the month of the run.
TREND_MONTHS = 2


class RefreshStrategy(StrEnum):
    """Determines which products a refresh rewrites and which reviews it reads.

    ``FULL``: rebuilds all products. ``NEWEST_ONLY``: rebuilds products reviewed at or after the watermark
    from their latest reviews only; cheap, but discards their history. ``RECOMPUTE``: rebuilds the same
    products from all their reviews; misses late-arriving reviews dated before the watermark.
    ``LATE_SAFE``: merges newly loaded reviews into running totals stored in each row; matches ``FULL``.
    """

    FULL = "full"
    NEWEST_ONLY = "newest_only"
    RECOMPUTE = "recompute"
    LATE_SAFE = "late_safe"


def get_mart_table(warehouse: Warehouse, name: str = "product_analysis") -> Table:
    """Return a business-layer table that is keyed by product and tracks the high-water mark."""
    return warehouse.table(
        name, "business", key=PRODUCT_KEY, mark_by="last_review_date"
    )


def is_at_or_after_watermark(
    watermark: int | None, time_column: str = "review_time"
) -> Column:
    """Test whether ``time_column`` is at or after ``watermark`` (epoch microseconds). ``None`` matches no rows."""
    return F.col(time_column) >= from_epoch_micros(watermark)


def refresh_mart(
    mart: Table,
    reviews: DataFrame,
    products: DataFrame,
    rule: RefreshStrategy,
    run_time: datetime,
    **audit_columns: Column,
) -> None:
    """Refresh the mart with the strategy ``rule``. The first run with a strategy is a full rebuild.

    Only the two strategies based on the high-water mark can continue from a mart written by ``FULL``.
    ``audit_columns`` are added to the rows that this run writes.
    """
    metadata = {"rule": rule}
    previous_rule = mart.notes.get("rule")
    is_full_refresh = rule == RefreshStrategy.FULL or previous_rule not in (
        rule,
        RefreshStrategy.FULL,
    )
    if rule == RefreshStrategy.LATE_SAFE:
        is_full_refresh = not follows(mart, reviews)
        incoming = filter_unprocessed_loads(mart, reviews)
        metadata |= get_load_watermark(mart, reviews)
        mart_rows = build_incremental_mart(
            incoming,
            products,
            (
                None
                if is_full_refresh
                else filter_affected_products(mart.read(), incoming)
            ),
        )
    elif is_full_refresh:
        mart_rows = product_mart(reviews, products)
    elif rule == RefreshStrategy.RECOMPUTE:
        affected_keys = reviews.filter(
            is_at_or_after_watermark(mart.high_water_mark)
        ).select("product_id")
        mart_rows = aggregate_for_keys(
            partial(product_mart, products=products),
            reviews,
            affected_keys,
            nullable=False,
        )
    else:
        mart_rows = _build_mart_from_latest_reviews(
            reviews, products, mart.high_water_mark, run_time
        )
    write = mart.replace if is_full_refresh else mart.upsert
    write(mart_rows.withColumns(audit_columns), **metadata)


def replay_history(mart: Table, reviews: DataFrame) -> None:
    """Apply ``RefreshStrategy.NEWEST_ONLY`` to the core metrics once per load month, in chronological order.

    Each run commits its month as a checkpoint, so an interrupted replay resumes after the last completed one.
    Only the list of months is collected to the driver.
    """
    mart.create_like(
        compute_core_metrics(reviews).withColumn(
            "refreshed_month", timestamp_literal(None)
        )
    )
    load_months = reviews.select(month_start(F.col("_loaded_at"))).distinct().collect()
    for (month,) in sorted(load_months):
        checkpoint = mart.notes.get("finished_month", "")
        if month.isoformat() <= checkpoint:
            continue
        loaded_reviews = reviews.filter(
            F.col("_loaded_at") < timestamp_literal(shift_month(month, 1))
        )
        if checkpoint:
            metrics = _get_latest_per_product(
                compute_core_metrics(
                    loaded_reviews.filter(
                        is_at_or_after_watermark(mart.high_water_mark)
                    ),
                    "review_time",
                )
            )
        else:
            metrics = compute_core_metrics(loaded_reviews)
        mart.upsert(
            metrics.withColumn("refreshed_month", timestamp_literal(month)),
            finished_month=month.isoformat(),
        )


def audit_refresh_drift(reviews: DataFrame, built_at: datetime) -> DataFrame:
    """Find the products that ``RefreshStrategy.NEWEST_ONLY`` miscounts in a mart built at ``built_at``.

    The cause is ``truncated`` if the refresh keeps only the product's latest reviews, ``missing`` if
    the product is never inserted into the mart, and ``stale`` if its late-arriving reviews are skipped.
    """
    is_in_initial_build = F.col("_loaded_at") < timestamp_literal(built_at)
    watermark = (
        reviews.filter(is_in_initial_build)
        .agg(epoch_micros(F.max("review_time")))
        .first()[0]
    )
    counts_by_time = reviews.groupBy(
        "product_id",
        F.when(is_at_or_after_watermark(watermark), F.col("review_time")).alias(
            "moment"
        ),
    ).agg(
        F.count("*").alias("reviews"),
        F.count_if(is_in_initial_build).alias("old_reviews"),
    )
    counts = counts_by_time.groupBy("product_id").agg(
        F.max_by("reviews", "moment").alias("newest"),
        F.sum("old_reviews").alias("old"),
        F.sum("reviews").alias("full_count"),
    )
    cause = (
        F.when(F.col("newest").isNotNull(), "truncated")
        .when(F.col("old") == 0, "missing")
        .otherwise("stale")
    )
    audited = counts.select(
        "product_id",
        F.coalesce("newest", "old").alias("mart_count"),
        "full_count",
        cause.alias("cause"),
    )
    return audited.filter(F.col("mart_count") != F.col("full_count"))


def _build_mart_from_latest_reviews(
    reviews: DataFrame, products: DataFrame, watermark: int | None, run_time: datetime
) -> DataFrame:
    statistics = compute_product_statistics(
        _get_latest_per_product(
            aggregate_review_totals(
                reviews.filter(is_at_or_after_watermark(watermark)), "review_time"
            )
        )
    )
    is_recent = F.col("review_time") >= timestamp_literal(
        shift_month(run_time, -TREND_MONTHS)
    )
    trends = compute_rating_changes(reviews.filter(is_recent))
    return select_mart_columns(
        statistics.join(trends, "product_id", "left").join(products, "product_id")
    )


def _get_latest_per_product(metrics: DataFrame) -> DataFrame:
    """Return the metrics row with the latest ``review_time`` for each product."""
    return deduplicate(metrics, PRODUCT_KEY, [F.desc("review_time")])
