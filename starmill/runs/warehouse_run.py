"""Entry points for a full warehouse run (ingest, build, check, log) and a checks-only run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.ingestion.loading import USER_KEY, LoadResult, ingest
from starmill.models.build import (
    WarehouseBuild,
    BuildOptions,
    build_models,
    read_stored_models,
)
from starmill.quality.suite import get_all_checks, check_report, failing_rows
from starmill.runs.log import log_run
from starmill.settings import CATEGORIES
from starmill.storage.scratch import used_up
from starmill.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """The result of a run: its run log ID, load result, built models and check report."""

    run_id: str
    load: LoadResult
    build: WarehouseBuild
    checks: DataFrame


def run_checks(
    warehouse: Warehouse, raw_df: DataFrame, build: WarehouseBuild, as_of: datetime
) -> DataFrame:
    """Run all data quality checks on the sources and built models, then write and return the report."""
    return warehouse.table("check_report", "quality").replace(
        check_report(get_all_checks(as_of), raw_df, build.built)
    )


def report_to_node_results(report_df: DataFrame) -> DataFrame:
    """Convert a check report to node results for the run log, one per check."""
    return report_df.select(
        F.lit("test").alias("resource_type"), F.col("status").alias("node_status")
    )


def run_warehouse(
    warehouse: Warehouse,
    downloads: DataFrame,
    run_time: datetime,
    key: Sequence[str] = USER_KEY,
    options: BuildOptions = BuildOptions(),
    run_id: str | None = None,
) -> RunResult:
    """Ingest new files from landed, fingerprinted ``downloads``, build and check the models, and log the run.

    Failing checks and rejected files never abort the run. Rerun it to recover from an interruption.
    """
    load_result = ingest(warehouse, downloads, run_time, key)
    build = build_models(warehouse, run_time, options, CATEGORIES)
    report_df = run_checks(
        warehouse, warehouse.raw.read(only=CATEGORIES), build, run_time
    )
    invocation_args = {"job": "run", "key": key, **asdict(options)}
    node_results_df = build.node_results().unionByName(
        report_to_node_results(report_df)
    )
    return RunResult(
        log_run(warehouse, run_time, invocation_args, node_results_df, run_id),
        load_result,
        build,
        report_df,
    )


def check_warehouse(
    warehouse: Warehouse, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Check the stored sources and models without rebuilding or modifying them, and log the run.

    Returns the report and the failing rows, which are written to ``check_report`` and ``failing_rows``.
    A check whose model is missing gets the status ``error``.
    """
    checks = get_all_checks(as_of)
    raw_df = warehouse.raw.read(only=CATEGORIES)
    models = read_stored_models(warehouse)
    report_df = warehouse.table("check_report", "quality").replace(
        check_report(checks, raw_df, models, if_missing="error")
    )
    with used_up(warehouse.spark):
        failing_df = warehouse.table("failing_rows", "quality").replace(
            failing_rows(checks, raw_df, models, report_df)
        )
    log_run(warehouse, as_of, {"job": "check"}, report_to_node_results(report_df))
    return report_df, failing_df
