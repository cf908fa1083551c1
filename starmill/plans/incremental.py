"""Jobs that refresh tables incrementally instead of rebuilding them.

If the target table is missing from ``output_dir``, an initial run builds it from rows loaded before ``cutoff``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.models.fact import select_product_reviews
from starmill.models.increments import (
    IncrementalFact,
    refresh_products,
    refresh_reviewers,
)
from starmill.models.mart_refresh import (
    RefreshStrategy,
    audit_refresh_drift,
    get_mart_table,
    refresh_mart,
    replay_history,
)
from starmill.models.product_mart import MONTH_RATING_COLUMNS
from starmill.operators import keyed
from starmill.plans.common import (
    CUTOFF,
    MART_METRICS,
    RUN_TIME,
    loaded_before,
    read_reviews,
    read_staged,
)
from starmill.schemas import PRODUCT_KEY, REVIEWER_KEY
from starmill.sources.inputs import read_input
from starmill.storage.scratch import used_up
from starmill.storage.warehouse import Warehouse


def product_analysis_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the product mart past its high-water mark, using only each product's latest reviews."""
    return _run_mart_refresh(
        spark, input_dir, output_dir, RefreshStrategy.NEWEST_ONLY, cutoff, run_time
    ).drop("refreshed")


def product_analysis_recompute(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Refresh the product mart past its high-water mark, using all reviews of each affected product."""
    return _run_mart_refresh(
        spark, input_dir, output_dir, RefreshStrategy.RECOMPUTE, cutoff
    )


def product_analysis_late_safe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Refresh the product mart by load time, so it matches a full rebuild despite late-arriving reviews."""
    return _run_mart_refresh(
        spark, input_dir, output_dir, RefreshStrategy.LATE_SAFE, cutoff
    )


def product_analysis_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the newest-only refresh for each load month, with each run building on the previous one."""
    mart = get_mart_table(Warehouse(spark, output_dir), "product_analysis_replay")
    replay_history(mart, read_reviews(spark, input_dir))
    return mart.read().select("product_id", *MART_METRICS, "refreshed_month")


def incremental_drift_audit(
    spark: SparkSession, input_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """List products with an incorrect review count after a newest-only refresh, with the cause."""
    return audit_refresh_drift(read_reviews(spark, input_dir), cutoff)


def fact_reviews_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Merge new loads into the fact table and product dimension, and return the changed fact rows."""
    staged = read_staged(spark, input_dir)
    incremental_fact = IncrementalFact(Warehouse(spark, output_dir))
    if not incremental_fact.follows(staged):
        incremental_fact.build(staged.filter(loaded_before(cutoff)))
    return incremental_fact.refresh(staged).select(
        F.col("category").alias("source_category"),
        "review_id",
        "product_id",
        "change_type",
        "old_category",
        "product_category",
        "review_month",
    )


def dim_reviewers_incremental(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert reviewers with newly loaded reviews and report their previous and current types."""
    reviews = read_reviews(spark, input_dir)
    dimension = Warehouse(spark, output_dir).table(
        "dim_reviewers", "core", key=REVIEWER_KEY
    )
    if not dimension.version:
        refresh_reviewers(dimension, reviews.filter(loaded_before(cutoff)), cutoff)
    return refresh_reviewers(dimension, reviews, run_time).select(
        *REVIEWER_KEY,
        "products_reviewed",
        "avg_rating",
        "total_helpful_votes",
        "reviewer_type",
        "previous_type",
    )


def replace_by_key(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    key: Sequence[str] = ("user_id", "asin"),
) -> DataFrame:
    """Merge reviews loaded at or after ``cutoff``, replacing existing rows with the same key."""
    reviews = read_input(spark, input_dir, "raw_reviews").select(
        "category",
        "review_id",
        "user_id",
        "asin",
        "overall_rating",
        "helpful_vote",
        "_loaded_at",
    )
    table = Warehouse(spark, output_dir).table("current_reviews")
    existing = (
        table.read()
        if table.version
        else table.replace(reviews.filter(loaded_before(cutoff)))
    )
    return table.replace(
        keyed.replace_by_key(
            existing, reviews.filter(~loaded_before(cutoff)), key, ["review_id"]
        )
    )


def _run_mart_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    rule: RefreshStrategy,
    cutoff: datetime,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh and return the mart. ``refreshed`` is false for rows not updated since the initial build."""
    warehouse = Warehouse(spark, output_dir)
    mart = get_mart_table(warehouse, f"product_analysis_{rule}")
    products = warehouse.table(f"dim_products_{rule}", "core", key=PRODUCT_KEY)

    def refresh_tables(staged: DataFrame, refreshed: bool) -> None:
        refresh_products(products, staged)
        with used_up(spark):
            refresh_mart(
                mart,
                select_product_reviews(staged),
                products.read(),
                rule,
                run_time,
                refreshed=F.lit(refreshed),
            )

    all_staged = read_staged(spark, input_dir)
    if not mart.version:
        refresh_tables(all_staged.filter(loaded_before(cutoff)), refreshed=False)
    refresh_tables(all_staged, refreshed=True)
    return mart.read().select(
        "product_id",
        "product_category",
        *MART_METRICS,
        *MONTH_RATING_COLUMNS,
        "refreshed",
    )
