"""The run log: one row per run, with model and test counts by status."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.statistics import safe_divide
from starmill.functions.times import truncate_to_second
from starmill.operators.joins import spread_join
from starmill.operators.ordering import with_running_count
from starmill.schemas import JOB_RUNS_SCHEMA
from starmill.sources.literals import create_literal_df
from starmill.storage.warehouse import Warehouse

# Maps each run log counter to the node type and statuses it counts. Other results are ignored.
COUNTERS = {
    "models_run": ("model", ["success"]),
    "models_skipped": ("model", ["skipped"]),
    "models_errored": ("model", ["error"]),
    "tests_run": ("test", ["pass", "fail"]),
    "tests_failed": ("test", ["fail"]),
}


def aggregate_result_counts(results: DataFrame) -> DataFrame:
    """Compute the counters and ``run_status`` for each run that has results. ``results`` may be a stream."""
    return results.groupBy("run_id").agg(
        *(
            F.count_if(_matches_counter(counter)).cast("int").alias(counter)
            for counter in COUNTERS
        ),
        F.when(F.bool_or(_is_failure()), "error")
        .otherwise("success")
        .alias("run_status"),
    )


def build_log_entries(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Build one log row per run. Runs without results default to ``success`` with zero counts."""
    runs_with_counts = runs.join(aggregate_result_counts(results), "run_id", "left")
    entries = runs_with_counts.fillna(
        {"run_status": "success", **dict.fromkeys(COUNTERS, 0)}
    )
    return entries.withColumn("run_timestamp", truncate_to_second(F.col("started_at")))


def log_run(
    warehouse: Warehouse,
    started_at: datetime,
    arguments: Mapping[str, object],
    results: DataFrame,
    run_id: str | None = None,
) -> str:
    """Upsert a run into the warehouse's run log, keyed by run ID, and return that ID."""
    run = {
        "run_id": run_id or str(uuid4()),
        "started_at": started_at.isoformat(),
        "target_name": warehouse.target.name,
        "target_schema": warehouse.target.base,
        "invocation_args": json.dumps(arguments, default=str),
    }
    run_results = results.withColumn("run_id", F.lit(run["run_id"]))
    entry = build_log_entries(
        create_literal_df(warehouse.spark, [run], JOB_RUNS_SCHEMA), run_results
    )
    warehouse.run_log.upsert(entry, last_run=run["run_id"])
    return run["run_id"]


def compute_weekly_health(run_log: DataFrame) -> DataFrame:
    """Compute run counts, failure counts and the test failure rate per target and week (starting Monday)."""
    week_start = F.trunc(F.col("run_timestamp").cast("date"), "week").alias(
        "week_start"
    )
    return run_log.groupBy("target_name", week_start).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("run_status") == "error").alias("failed_runs"),
        F.sum("models_errored").alias("models_errored"),
        safe_divide(F.sum("tests_failed"), F.sum("tests_run")).alias(
            "test_failure_rate"
        ),
    )


def compute_failure_history(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Compute run and failure counts, last failure time and longest failure streak per target and model or test.

    Streaks are found with gaps and islands: consecutive failures share the same running success count.
    That count is computed over sorted ranges, so a node with a very long history is not sorted in one task.
    """
    node_key = ["target_name", "resource_type", "node_name"]
    node_outcomes = (
        results.filter(F.col("resource_type").isin("model", "test"))
        .groupBy("run_id", "resource_type", "node_name")
        .agg((F.count_if(_is_failure()) > 0).alias("failed"))
    )
    node_runs = spread_join(
        node_outcomes,
        runs.select("run_id", "target_name", "started_at"),
        ["run_id"],
        ["node_name"],
        sized_by=results,
    )
    runs_with_success_count = with_running_count(
        node_runs, "successes", [*node_key, "started_at", "run_id"], ~F.col("failed")
    )
    streaks = runs_with_success_count.groupBy(*node_key, "successes").agg(
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failures"),
        F.max(F.when(F.col("failed"), F.col("started_at"))).alias("last_failure"),
    )
    return streaks.groupBy(*node_key).agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        F.max("last_failure").alias("last_failed_at"),
        F.max("failures").alias("longest_streak"),
    )


def _matches_counter(counter: str) -> Column:
    resource_type, statuses = COUNTERS[counter]
    return (F.col("resource_type") == resource_type) & F.col("node_status").isin(
        statuses
    )


def _is_failure() -> Column:
    return _matches_counter("models_errored") | _matches_counter("tests_failed")
