"""Streaming jobs that process all available input and return the table they maintain.

Each job streams from its input table. When rerun with the same ``output_dir``, it resumes from its
checkpoint and processes the files added since the previous run.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.ingestion.loading import LOAD_BATCH_BYTES
from starmill.models.fact import select_product_reviews
from starmill.models.mart_refresh import get_mart_table
from starmill.models.product_mart import MONTH_RATING_COLUMNS
from starmill.models.staging import stage_reviews
from starmill.plans.common import MART_METRICS, RUN_TIME, STORE_FOLDER, open_warehouse
from starmill.quality.monitoring import count_row_check_failures
from starmill.runs.log import aggregate_result_counts
from starmill.schemas import PRODUCT_KEY, REVIEWER_KEY
from starmill.sources.inputs import read_input, stream_input
from starmill.storage.warehouse import Warehouse
from starmill.streaming import alerts, files, models
from starmill.streaming.runner import run_available_now, upsert_changes


def stream_load_new_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    group_bytes: int = LOAD_BATCH_BYTES,
) -> DataFrame:
    """Load each arriving gzip file exactly once, and return the rows that the stream added."""
    warehouse = open_warehouse(spark, input_dir, output_dir, "raw_reviews")
    downloads = stream_input(spark, input_dir, "file_downloads", all_at_once=True)
    options = {
        "current_lines": partial(read_input, spark, input_dir, "review_lines"),
        "group_bytes": group_bytes,
    }
    run_available_now(
        spark,
        files.load_arriving_files(downloads, warehouse, lambda: run_time, **options),
    )
    return warehouse.raw.read(adopted=False).select(
        "category",
        "review_id",
        "download_id",
        "line_no",
        "asin",
        "overall_rating",
        "helpful_vote",
        "review_time",
    )


def stream_file_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    store_folder: str = STORE_FOLDER,
) -> DataFrame:
    """Record each new file version once as downloads arrive, and return the ledger."""
    warehouse = open_warehouse(spark, input_dir, output_dir, "file_ledger")
    downloads = stream_input(spark, input_dir, "file_downloads", all_at_once=True)
    read_lines = partial(read_input, spark, input_dir, "review_lines")
    run_available_now(
        spark,
        files.maintain_ledger(downloads, read_lines, warehouse.ledger, store_folder),
    )
    return warehouse.ledger.read()


def stream_dim_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the product dimension from a stream of reviews."""
    dimension = Warehouse(spark, output_dir).table(
        "dim_products", "live", key=PRODUCT_KEY
    )
    run_available_now(
        spark, models.maintain_products(_stream_staged(spark, input_dir), dimension)
    )
    return dimension.read()


def stream_dim_reviewers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the reviewer dimension, with exact product counts, from a stream of reviews."""
    dimension = Warehouse(spark, output_dir).table(
        "dim_reviewers", "live", key=REVIEWER_KEY
    )
    run_available_now(
        spark, models.maintain_reviewers(_stream_reviews(spark, input_dir), dimension)
    )
    return dimension.read()


def stream_monthly_ratings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain rating and sentiment per product and month; late-arriving reviews update past months."""
    ratings = Warehouse(spark, output_dir).table(
        "monthly_ratings", "live", key=["product_id", "review_month"]
    )
    run_available_now(
        spark,
        models.maintain_monthly_ratings(_stream_reviews(spark, input_dir), ratings),
    )
    return ratings.read()


def stream_refresh_products(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the product mart as reviews arrive so that it matches a full rebuild."""
    mart = Warehouse(spark, output_dir).table(
        "product_analysis", "live", key=PRODUCT_KEY
    )
    run_available_now(
        spark, models.maintain_mart(_stream_reviews(spark, input_dir), mart)
    )
    return mart.read().select(
        "product_id",
        "product_category",
        *MART_METRICS,
        "positive_reviews",
        "negative_reviews",
        *MONTH_RATING_COLUMNS,
    )


def stream_refresh_products_by_mark(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the product mart once per load month; reviews older than its high-water mark trigger no refresh."""
    warehouse = Warehouse(spark, output_dir)
    received_reviews = warehouse.table("received_reviews", "live")
    totals = warehouse.table(
        "product_totals", "live", schema=models.PRODUCT_TOTALS_SCHEMA, key=PRODUCT_KEY
    )
    mart = get_mart_table(warehouse, "product_analysis_by_mark")
    reviews = _stream_reviews(spark, input_dir, all_at_once=True)
    run_available_now(
        spark,
        models.maintain_mart_by_watermark(reviews, received_reviews, totals, mart),
    )
    return mart.read().select("product_id", *MART_METRICS, "refreshed_month")


def stream_quality_counters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the incoming rows that fail the row-level checks, per category and load date."""
    counters = Warehouse(spark, output_dir).table(
        "quality_counters", "live", key=["category", "load_date"]
    )
    run_available_now(
        spark,
        upsert_changes(
            count_row_check_failures(_stream_staged(spark, input_dir)), counters
        ),
    )
    return counters.read()


def stream_vote_outlier_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on incoming reviews whose vote counts are outliers relative to the product's earlier loads."""
    warehouse = Warehouse(spark, output_dir)
    vote_history = warehouse.table(
        "vote_history", "live", schema=alerts.VOTE_HISTORY_SCHEMA, key=PRODUCT_KEY
    )
    vote_alerts = warehouse.table("vote_alerts", "live")
    run_available_now(
        spark,
        alerts.alert_on_vote_outliers(
            _stream_reviews(spark, input_dir, all_at_once=True),
            vote_history,
            vote_alerts,
        ),
    )
    return vote_alerts.read()


def stream_run_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's counts and status as its node results arrive."""
    summaries = Warehouse(spark, output_dir).table(
        "run_summaries", "live", key=["run_id"]
    )
    run_available_now(
        spark,
        upsert_changes(
            aggregate_result_counts(stream_input(spark, input_dir, "node_results")),
            summaries,
        ),
    )
    return summaries.read()


def _stream_staged(spark: SparkSession, input_dir: str) -> DataFrame:
    return stage_reviews(stream_input(spark, input_dir, "raw_reviews"))


def _stream_reviews(
    spark: SparkSession, input_dir: str, all_at_once: bool = False
) -> DataFrame:
    return select_product_reviews(
        stage_reviews(stream_input(spark, input_dir, "raw_reviews", all_at_once))
    )
