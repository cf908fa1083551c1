"""Jobs that run multiple warehouse layers, and jobs that update or analyse the run log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.times import timestamp_literal
from starmill.models.build import (
    MODELS,
    REFRESHED_AT_COLUMN,
    WarehouseBuild,
    BuildOptions,
    build_models,
)
from starmill.models.catalog import publish_catalog
from starmill.models.mart_refresh import RefreshStrategy
from starmill.models.product_mart import MONTH_RATING_COLUMNS
from starmill.plans.common import (
    LATER_FEED,
    MART_METRICS,
    RUN_TIME,
    SECOND_RUN_TIME,
    fingerprint_input,
    open_warehouse,
)
from starmill.quality.suite import COLUMN_CHECKS, check_report
from starmill.runs.log import (
    compute_failure_history,
    build_log_entries,
    log_run,
    compute_weekly_health,
)
from starmill.runs.warehouse_run import (
    report_to_node_results,
    check_warehouse,
    run_checks,
    run_warehouse,
)
from starmill.sources.inputs import read_input
from starmill.storage.warehouse import Target, Warehouse

_BOOTSTRAP_TABLES = ("raw_reviews", "file_ledger", "run_log")


def review_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load new files, build every model, run all checks and log the run; return the product mart."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, *_BOOTSTRAP_TABLES, target=target
    )
    build = run_warehouse(
        warehouse, fingerprint_input(warehouse, input_dir), run_time
    ).build
    build.raise_if_incomplete()
    return build.built["product_analysis"].select(
        "product_id", "product_category", *MART_METRICS
    )


def warehouse_second_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = SECOND_RUN_TIME,
) -> DataFrame:
    """Rerun the warehouse on the later downloads, refreshing the product mart from its high-water mark.

    Returns the mart with a ``refreshed`` flag for this run and each product's ``fact_rows``. The mart's review
    count differs from ``fact_rows`` where the refresh used only the latest reviews or missed late arrivals.
    """
    build = _run_on_later_feed(
        spark,
        input_dir,
        output_dir,
        target,
        run_time,
        BuildOptions(RefreshStrategy.NEWEST_ONLY),
    )
    fact_counts = (
        build.built["fact_reviews"]
        .groupBy("product_id")
        .agg(F.count("*").alias("fact_rows"))
    )
    return _select_mart_with_refresh_flag(build, run_time).join(
        fact_counts, "product_id"
    )


def warehouse_incremental_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = SECOND_RUN_TIME,
) -> DataFrame:
    """Rerun the warehouse on the later downloads, updating every model incrementally.

    Returns the product mart, which matches a full rebuild, with a ``refreshed`` flag for this run.
    """
    options = BuildOptions(RefreshStrategy.LATE_SAFE, incremental=True)
    return _select_mart_with_refresh_flag(
        _run_on_later_feed(spark, input_dir, output_dir, target, run_time, options),
        run_time,
    )


def build_warehouse_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and publish all eight models, log the run, and return the build report."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", target=target
    )
    build = build_models(warehouse, run_time)
    log_run(warehouse, run_time, {"job": "build"}, build.node_results())
    return build.report()


def declared_checks_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the models and report failure counts for the 23 column checks on models and sources."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", target=target
    )
    return check_report(
        COLUMN_CHECKS, warehouse.raw.read(), build_models(warehouse, run_time).built
    )


def quality_suite_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the models, run all 28 checks, log the run and return the stored report."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", target=target
    )
    build = build_models(warehouse, run_time)
    report = run_checks(warehouse, warehouse.raw.read(), build, run_time)
    log_run(
        warehouse,
        run_time,
        {"job": "check"},
        build.node_results().unionByName(report_to_node_results(report)),
    )
    return report


def check_built_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run all 28 checks on the stored warehouse and return one row per failure."""
    _, failing_rows = check_warehouse(
        _get_or_build_warehouse(spark, input_dir, output_dir, target, run_time),
        run_time,
    )
    return failing_rows


def warehouse_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    target: Target = Target(),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Profile every column of the stored models: type, row count, null count and approximate distinct count."""
    return publish_catalog(
        _get_or_build_warehouse(spark, input_dir, output_dir, target, run_time)
    )


def run_log_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a summary of each finished run into the run log and return the log."""
    run_log = open_warehouse(spark, input_dir, output_dir, "run_log").run_log
    run_log.upsert(build_log_entries(*_read_runs_and_results(spark, input_dir)))
    return run_log.read()


def run_health_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise the run log per target and week: runs, failed runs and test failure rate."""
    return compute_weekly_health(read_input(spark, input_dir, "run_log"))


def node_failure_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the failure count, last failure time and longest failure streak of each model and test per target."""
    return compute_failure_history(*_read_runs_and_results(spark, input_dir))


def _run_on_later_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    target: Target,
    run_time: datetime,
    options: BuildOptions,
) -> WarehouseBuild:
    """Run the warehouse on the later downloads, processing the initial feed first if it has never run."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, *_BOOTSTRAP_TABLES, target=target
    )
    if "last_run" not in warehouse.run_log.notes:
        run_warehouse(
            warehouse,
            fingerprint_input(warehouse, input_dir),
            RUN_TIME,
            options=options,
        )
    later_feed = fingerprint_input(warehouse, input_dir, LATER_FEED)
    build = run_warehouse(warehouse, later_feed, run_time, options=options).build
    build.raise_if_incomplete()
    return build


def _select_mart_with_refresh_flag(
    build: WarehouseBuild, run_time: datetime
) -> DataFrame:
    is_refreshed = (F.col(REFRESHED_AT_COLUMN) == timestamp_literal(run_time)).alias(
        "refreshed"
    )
    mart = build.stored("product_analysis").read()
    return mart.select(
        "product_id",
        "product_category",
        *MART_METRICS,
        *MONTH_RATING_COLUMNS,
        is_refreshed,
    )


def _get_or_build_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    target: Target,
    run_time: datetime,
) -> Warehouse:
    """Open the warehouse in ``output_dir``, building its models from the input only if none exist."""
    warehouse = open_warehouse(
        spark, input_dir, output_dir, "raw_reviews", target=target
    )
    if not any(
        warehouse.table(name, model.layer).version for name, model in MODELS.items()
    ):
        build_models(warehouse, run_time)
    return warehouse


def _read_runs_and_results(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, input_dir, "job_runs"), read_input(
        spark, input_dir, "node_results"
    )
