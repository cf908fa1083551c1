"""End-to-end tests for model builds, quality checks and run logging via the Python API and the CLI."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starmill import cli
from starmill.models import build as build_module
from starmill.models.build import MODELS, BuildOptions, build_models
from starmill.models.catalog import profile_columns
from starmill.models.mart_refresh import RefreshStrategy
from starmill.plans import get_all_jobs, runs
from starmill.plans.common import CUTOFF, RUN_TIME, loaded_before, open_warehouse
from starmill.quality import checks, suite
from starmill.schemas import RAW_REVIEWS_SCHEMA
from starmill.storage.warehouse import Target, Warehouse
from tests.support import (
    ARROW_TYPES,
    append_rows,
    assert_matches_reference_sql,
    create_df,
    make_raw_review,
    make_review_line,
    to_sorted_tuples,
    run_reference_sql,
    write_gzip,
    write_inputs,
)

RUN_SUMMARY_COLUMNS = [
    "run_status",
    "models_run",
    "models_skipped",
    "models_errored",
    "tests_run",
    "tests_failed",
]


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_published_models_match_reference_sql(spark, awkward_dir, tmp_path):
    target = Target("ci", "trial")
    build_models(
        open_warehouse(spark, awkward_dir, str(tmp_path), "raw_reviews", target=target),
        RUN_TIME,
    )
    for name, model in MODELS.items():
        assert_matches_reference_sql(
            spark.table(f"trial_{model.layer}.{name}"), name, awkward_dir
        )


@pytest.mark.parametrize("planning", ["spark", "as_if_large"])
def test_incremental_build_matches_reference_sql(
    spark, awkward_dir, tmp_path, request, planning
):
    request.getfixturevalue(planning)
    warehouse = Warehouse(spark, str(tmp_path), Target("ci", "grown"))
    raw_df = open_warehouse(spark, awkward_dir, None, "raw_reviews").raw.read()
    for batch_df in (
        raw_df.filter(loaded_before(CUTOFF)),
        raw_df.filter(~loaded_before(CUTOFF)),
    ):
        warehouse.raw.append(batch_df)
        build_models(
            warehouse,
            RUN_TIME,
            BuildOptions(RefreshStrategy.LATE_SAFE, incremental=True),
        ).raise_if_incomplete()
    for name, model in MODELS.items():
        assert_matches_reference_sql(
            spark.table(f"grown_{model.layer}.{name}"), name, awkward_dir
        )


def test_incremental_build_handles_tied_and_out_of_order_load_timestamps(
    spark, tmp_path
):
    rows = [make_raw_review("adopted", _loaded_at=RUN_TIME)]
    warehouse = open_warehouse(
        spark, write_inputs(tmp_path / "first", raw_reviews=rows), None, "raw_reviews"
    )
    rows += [
        make_raw_review("tied", category="digital_music", _loaded_at=RUN_TIME),
        make_raw_review("earlier"),
    ]
    for batch in ([], rows[1:2], rows[2:]):
        warehouse.raw.append(create_df(spark, batch, warehouse.raw.schema))
        build_result = build_models(
            warehouse,
            RUN_TIME,
            BuildOptions(RefreshStrategy.LATE_SAFE, incremental=True),
        )
    full_input_dir = write_inputs(tmp_path / "all", raw_reviews=rows)
    for name in set(MODELS) - {"stg_subscription_boxes"}:
        assert_matches_reference_sql(build_result.built[name], name, full_input_dir)


def test_check_command_validates_stored_tables_without_rebuilding(
    spark, command, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    input_dir = write_inputs(
        tmp_path / "input",
        raw_reviews=[make_raw_review("a", overall_rating=7.0, _loaded_at=RUN_TIME)],
    )
    runs.build_warehouse_models(spark, input_dir, warehouse.root)
    mart = warehouse.table("product_analysis", "business")
    products = warehouse.table("dim_products", "core")
    orphan_df = mart.read().withColumn("product_id", F.lit("stray"))
    mart.append(orphan_df.union(orphan_df))
    products.replace(products.read().withColumn("product_category", F.lit("toys")))
    for file in tmp_path.glob("warehouse/*/dim_reviewers/data/*/*.parquet"):
        file.write_bytes(b"corrupted for the test")
    versions_before = mart.version, products.version

    assert (
        command(
            "check", "--output", warehouse.root, "--run-time", "2024-07-04", "--strict"
        )
        == 1
    )

    assert (
        "stray" in capsys.readouterr().out
        and (mart.version, products.version) == versions_before
    )
    assert to_sorted_tuples(warehouse.table("failing_rows", "quality").read()) == [
        ("dim_products", "accepted_values", "toys", None, 1.0),
        ("fact_reviews", "between", "a", "P1", 7.0),
        ("fact_reviews", "rating_range", "a", "P1", 7.0),
        ("gift_cards", "between", "a", "P1", 7.0),
        ("product_analysis", "relationships", "stray", None, None),
        ("product_analysis", "relationships", "stray", None, None),
        ("staging", "table_freshness", "stg_gift_cards", None, 72.0),
    ]
    errors_df = (
        warehouse.table("check_report", "quality").read().filter("status = 'error'")
    )
    assert to_sorted_tuples(errors_df) == [
        ("reviewer_analysis", "relationships", None, "error")
    ]
    assert ("error", 0, 0, 0, 27, 6) in to_sorted_tuples(
        warehouse.run_log.read().select(RUN_SUMMARY_COLUMNS)
    )
    assert to_sorted_tuples(
        get_all_jobs()["check_rating_range"](spark, warehouse.root)
    ) == [("a", 7.0)]


def test_check_error_does_not_affect_other_checks_in_same_scan(spark):
    bad_cast_check = suite.row_check(
        "gift_cards", "bad_cast", lambda: F.col("review_text").cast("int") > 0
    )
    standalone_check = suite.Check("gift_cards", "bad_listing", bad_cast_check.failing)
    all_checks = [
        bad_cast_check,
        standalone_check,
        suite.between("gift_cards", "overall_rating", 1, 4),
    ]
    report_df = suite.check_report(
        all_checks, create_df(spark, [make_raw_review("a")], RAW_REVIEWS_SCHEMA), {}
    )
    expected = [
        ("bad_cast", None, "error"),
        ("bad_listing", None, "error"),
        ("between", 1, "fail"),
    ]
    assert to_sorted_tuples(report_df.drop("model")) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_catalog_types_and_statistics_match_reference_sql(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    catalog = {
        (row.model, row.column_name): row
        for row in runs.warehouse_catalog(spark, input_dir).collect()
    }
    for name, model in MODELS.items():
        reference_table = run_reference_sql(name, input_dir)
        for column_name, values in zip(
            reference_table.column_names, reference_table.columns, strict=True
        ):
            row = catalog.pop((name, column_name))
            distinct_count = len(
                {
                    round(v, 6) if isinstance(v, float) else v
                    for v in values.drop_null().to_pylist()
                }
            )
            assert (row.schema_name, ARROW_TYPES[row.data_type]) == (
                f"warehouse_{model.layer}",
                values.type,
            )
            assert (row.row_count, row.null_count) == (len(values), values.null_count)
            assert abs(row.distinct_estimate - distinct_count) <= max(
                2, 0.05 * distinct_count
            )
    assert not catalog


def test_catalog_includes_empty_models_and_counts_signed_zeros_as_one_value(
    spark, tmp_path
):
    catalog_df = runs.warehouse_catalog(spark, write_inputs(tmp_path))
    counts_df = catalog_df.select(
        "model", "row_count", "null_count", "distinct_estimate"
    ).distinct()
    assert to_sorted_tuples(counts_df) == [(name, 0, 0, 0) for name in sorted(MODELS)]
    doubles_df = create_df(
        spark, [(0.0,), (-0.0,), (-1e-9,), (1.0,), (None,)], "value double"
    )
    assert to_sorted_tuples(profile_columns(doubles_df)) == [
        ("value", "double", 5, 1, 2)
    ]


def test_model_failure_preserves_table_and_skips_only_downstream_models(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "input", raw_reviews=[make_raw_review("a")])
    output_dir = str(tmp_path / "output")
    runs.build_warehouse_models(spark, input_dir, output_dir)
    original_builder = build_module.reviewer_dimension
    monkeypatch.setattr(
        build_module,
        "reviewer_dimension",
        lambda *args: original_builder(*args).filter(F.raise_error("made up").isNull()),
    )

    report_df = runs.quality_suite_run(spark, input_dir, output_dir)

    assert spark.table("warehouse_core.dim_reviewers").count() == 1
    assert {row.model for row in report_df.filter("status = 'skipped'").collect()} == {
        "reviewer_analysis"
    }
    run_log_df = Warehouse(spark, output_dir).run_log.read().select(RUN_SUMMARY_COLUMNS)
    assert to_sorted_tuples(run_log_df) == [
        ("error", 6, 1, 1, 25, 1),
        ("success", 8, 0, 0, 0, 0),
    ]


def test_run_command_builds_warehouse_from_landing_directory(spark, command, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "warehouse"
    options = [
        "--landing",
        landing_dir,
        "--output",
        output_dir,
        "--target",
        "prod",
        "--incremental",
        "--strict",
    ]
    write_gzip(
        landing_dir / "Gift_Cards.jsonl.gz",
        [make_review_line("a", text="Redeemed at once")],
    )
    write_gzip(
        landing_dir / "Garden_Tools.jsonl.gz", [make_review_line("a", asin="spade")]
    )
    assert command("run", *options, "--run-time", "2024-07-01T02:00+02:00") == 0
    write_gzip(
        landing_dir / "Digital_Music.jsonl.gz", [make_review_line("b", rating=7)]
    )
    assert command("run", *options, "--run-time", "2024-07-02") == 1

    mart_df = spark.sql(
        "SELECT product_id, product_category, review_count, avg_rating FROM business.product_analysis"
    )
    assert to_sorted_tuples(mart_df) == [("P1", "digital_music", 2, 6.0)]
    assert spark.table("staging.stg_gift_cards").first().mentions_redemption
    run_log_df = Warehouse(spark, str(output_dir)).run_log.read()
    assert to_sorted_tuples(
        run_log_df.select("run_timestamp", "target_name", *RUN_SUMMARY_COLUMNS)
    ) == [
        (datetime(2024, 7, 1), "prod", "success", 8, 0, 0, 28, 0),
        (datetime(2024, 7, 2), "prod", "error", 8, 0, 0, 28, 3),
    ]
    assert json.loads(run_log_df.first().invocation_args)["mart_refresh"] == "late_safe"


def test_missing_run_log_is_created_but_missing_input_directory_raises(spark, tmp_path):
    append_rows(tmp_path, "job_runs", [("r1", RUN_TIME, "dev", None, None)])
    append_rows(tmp_path, "node_results", [("r1", "a check", "test", "fail")])
    assert to_sorted_tuples(
        runs.run_log_upsert(spark, str(tmp_path)).select(RUN_SUMMARY_COLUMNS)
    ) == [("error", 0, 0, 0, 1, 1)]
    with pytest.raises(FileNotFoundError):
        runs.build_warehouse_models(spark, str(tmp_path / "mistyped"))


def test_cli_runs_job_by_name_and_lists_all_jobs(
    spark, command, awkward_dir, tmp_path, capsys
):
    result_path = tmp_path / "result"
    assert (
        command(
            "job",
            "source_freshness",
            "--input",
            awkward_dir,
            "--run-time",
            "2024-07-01",
            "--save",
            result_path,
        )
        == 0
    )
    assert_matches_reference_sql(
        spark.read.parquet(str(result_path)), "source_freshness", awkward_dir
    )
    command("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"| `{name}` |" not in readme] == []


def test_column_checks_detect_invalid_data(spark):
    models = {
        "fact_reviews": create_df(
            spark,
            [
                (None, "P1", 0.5, "Positive"),
                ("r", "P1", None, "odd"),
                ("r", None, 5, "odd"),
                ("r", "P1", 1, None),
            ],
            "review_id string, product_id string, overall_rating double, sentiment string",
        ),
        "dim_products": create_df(
            spark,
            [("P1", "gift_cards"), ("P2", "books"), ("P2", None)],
            "product_id string, product_category string",
        ),
        "product_analysis": create_df(
            spark,
            [("P3", 1.5), (None, 1)],
            "product_id string, positive_review_ratio double",
        ),
        "reviewer_analysis": create_df(spark, [(None,)], "reviewer_id string"),
    }
    report_df = suite.check_report(
        suite.COLUMN_CHECKS,
        create_df(spark, [make_raw_review("a")] * 2, RAW_REVIEWS_SCHEMA),
        models,
    )
    assert report_df.count() == 23
    assert to_sorted_tuples(report_df.filter("status != 'pass'")) == [
        ("dim_products", "accepted_values", 1, "fail"),
        ("dim_products", "relationships", 2, "fail"),
        ("dim_products", "unique", 1, "fail"),
        ("fact_reviews", "accepted_values", 2, "fail"),
        ("fact_reviews", "between", 1, "fail"),
        ("fact_reviews", "not_null", 1, "fail"),
        ("fact_reviews", "unique", 1, "fail"),
        ("gift_cards", "unique", 1, "fail"),
        ("product_analysis", "between", 1, "fail"),
        ("product_analysis", "not_null", 1, "fail"),
        ("product_analysis", "relationships", 1, "fail"),
        ("reviewer_analysis", "accepted_values", None, "error"),
        ("reviewer_analysis", "not_null", 1, "fail"),
        ("reviewer_analysis", "relationships", None, "skipped"),
    ]


def test_freshness_threshold_boundaries(spark):
    one_microsecond = timedelta(microseconds=1)
    ages = {
        "ahead": -timedelta(seconds=1.5),
        "one day": timedelta(days=1),
        "over a day": timedelta(days=1) + one_microsecond,
        "two days": timedelta(days=2),
        "under 49 hours": timedelta(hours=49) - one_microsecond,
        "very old": timedelta(days=9, hours=5),
    }
    loads_df = create_df(
        spark,
        [(name, RUN_TIME - ages[name]) for name in ages],
        "name string, _loaded_at timestamp_ntz",
    )
    assert to_sorted_tuples(
        checks.classify_freshness(loads_df, "name", [*ages, "never"], RUN_TIME).drop(
            "last_loaded_at"
        )
    ) == [
        ("ahead", -1, "pass"),
        ("never", None, "error"),
        ("one day", 86_400, "pass"),
        ("over a day", 86_400, "warn"),
        ("two days", 172_800, "warn"),
        ("under 49 hours", 176_399, "error"),
        ("very old", 795_600, "error"),
    ]
    assert to_sorted_tuples(
        checks.find_stale_groups(loads_df, "name", RUN_TIME).drop("last_loaded_at")
    ) == [("very old", 221)]


def test_outlier_detection_requires_more_than_ten_rows_and_nonzero_stddev(spark):
    groups = {
        "ten": [0] * 9 + [9],
        "eleven": [0] * 10 + [9],
        "padded": [0] * 9 + [9, None],
        "constant": [4] * 20,
    }
    df = create_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value int",
    )
    assert to_sorted_tuples(
        checks.find_group_outliers(df, "name", "value", ["value"]).select(
            "name", "value"
        )
    ) == [("eleven", 9)]
    assert (
        checks.find_group_outliers(df, "name", "value", ["value"], deviations=2)
        .select("name")
        .distinct()
        .count()
        == 2
    )
