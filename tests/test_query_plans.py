"""Tests for physical plan properties that matter only at scale and are not visible in query results."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starmill.models.build import build_models
from starmill.plans import get_all_jobs
from starmill.plans.common import RUN_TIME, open_warehouse
from starmill.quality.suite import get_all_checks, check_report
from tests.support import make_review_line, write_inputs

# Before it refreshes anything, an incremental job writes the product dimension and its model in full.
FIRST_BUILD_WRITES = 2


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch):
    """Provide a function that runs a job and returns the plan of each write, followed by the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )

    def capture_and_write(writer, path):
        capture_plan(writer._df)
        original_write(writer, path)

    def run_job(job, input_dir=awkward_dir, *args):
        capture_plan(get_all_jobs()[job](spark, input_dir, *args))
        return plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return run_job


def find_review_scans(plan):
    return [
        node
        for node in plan.split("\n\n")
        if "Scan parquet" in node and "raw_reviews.parquet" in node
    ]


@pytest.mark.parametrize(
    "job",
    [
        "dim_products",
        "dim_reviewers",
        "monthly_rating_trends",
        "check_vote_outliers",
        "user_key_loss",
    ],
)
def test_review_text_column_is_pruned_when_unused(plans_of, job):
    scans = find_review_scans("\n\n".join(plans_of(job)))
    assert scans and not any("review_text" in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("stg_gift_cards", "EqualTo(category,gift_cards)"),
        ("check_rating_range", "LessThan(overall_rating,1.0)"),
        ("check_not_null", "IsNull(review_time)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plans_of, job, pushed):
    (scan,) = find_review_scans(plans_of(job)[-1])
    assert pushed in scan


@pytest.mark.parametrize(
    "job", ["product_analysis_late_safe", "fact_reviews_incremental"]
)
def test_refresh_by_load_time_scans_only_new_loads(plans_of, job):
    scans = find_review_scans("\n\n".join(plans_of(job)[FIRST_BUILD_WRITES:]))
    assert scans and all("GreaterThan(_loaded_at" in scan for scan in scans)


def test_refresh_by_review_time_scans_only_recent_reviews(plans_of, as_if_large):
    scans = find_review_scans(
        "\n\n".join(plans_of("product_analysis_incremental")[FIRST_BUILD_WRITES:])
    )
    assert scans and all(
        re.search(r"GreaterThan\(_loaded_at|GreaterThanOrEqual\(review_time", scan)
        for scan in scans
    )


def test_recompute_prefilters_reviews_before_aggregation(plans_of, as_if_large):
    *_, refresh_plan, _ = plans_of("product_analysis_recompute")
    assert re.search(
        r"HashAggregate \(\d+\)\n[ :+-]+Project \(\d+\)\n[ :+-]+BroadcastHashJoin LeftSemi",
        refresh_plan,
    )
    assert "bit_or" in refresh_plan and "<=>" not in refresh_plan


def test_load_prunes_category_partitions_and_prefilters_existing_keys(
    spark, plans_of, as_if_large, tmp_path
):
    for category in ("Gift_Cards", "Books"):
        tables = {
            "file_downloads": [(1, f"{category}.gz", "url", RUN_TIME)],
            "review_lines": [(1, 1, make_review_line("a"))],
        }
        *_, load_plan, _ = plans_of(
            "load_by_review_key",
            write_inputs(tmp_path / category, **tables),
            str(tmp_path / "output"),
        )
    assert (
        re.search(r"PartitionFilters: \[.*-books\)\]", load_plan)
        and "EqualTo(category,books)" in load_plan
    )
    assert "bit_or" in load_plan


def test_quality_checks_share_scans(spark, awkward_dir, as_if_large):
    warehouse = open_warehouse(spark, awkward_dir, None, "raw_reviews")
    models = build_models(warehouse, RUN_TIME).built
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_plans():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 40), 40
        )
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in map(executions.apply, range(executions.size()))
        }

    plans_before = get_recent_plans()
    assert (
        check_report(get_all_checks(RUN_TIME), warehouse.raw.read(), models)
        .filter("status = 'error'")
        .isEmpty()
    )
    scans = re.findall(
        r"Location: .*",
        "".join(
            plan
            for execution_id, plan in get_recent_plans().items()
            if execution_id not in plans_before
        ),
    )
    assert [
        sum(table in scan for scan in scans)
        for table in ("raw_reviews.parquet", "/fact_reviews/")
    ] == [2, 5]


@pytest.mark.parametrize(
    "job",
    [
        "fact_reviews",
        "product_analysis",
        "reviewer_analysis",
        "node_failure_history",
        "load_pending_files",
    ],
)
def test_plans_avoid_single_partitions_nested_loops_and_python_udfs(
    plans_of, as_if_large, job
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython",
        "".join(plans_of(job)),
    )
