"""Tests that streaming results match the reference SQL regardless of batch boundaries and restarts."""

import os
from datetime import datetime
from functools import partial
from operator import itemgetter

import pytest

from starmill.plans import get_all_jobs
from starmill.sources import inputs
from starmill.sources.landing import watch_folder
from starmill.storage.warehouse import Warehouse
from starmill.streaming import runner
from starmill.streaming.files import load_arriving_files
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_matches_reference_sql,
    make_raw_review,
    make_review_line,
    to_sorted_tuples,
    write_gzip,
    write_inputs,
)


@pytest.mark.parametrize(
    ("job", "source", "commits_before_stop", "options"),
    [
        ("stream_refresh_products_by_mark", "raw_reviews", 2, {}),
        ("stream_refresh_products_by_mark", "raw_reviews", 3, {}),
        ("stream_vote_outlier_alerts", "raw_reviews", 1, {}),
        ("stream_file_ledger", "file_downloads", 0, {}),
        ("stream_load_new_files", "file_downloads", 3, {"group_bytes": 4000}),
    ],
)
def test_stream_matches_reference_sql_when_ordered_input_is_split_across_restarts(
    spark, tmp_path, stop_after, job, source, commits_before_stop, options
):
    tables = generate_edge_case_tables()
    run_job = partial(
        get_all_jobs()[job], output_dir=str(tmp_path / "output"), **options
    )
    # The splits fall within a month and between rows with the same timestamp, and later files contain earlier rows.
    rows = sorted(
        tables[source],
        key=itemgetter("_loaded_at") if source == "raw_reviews" else itemgetter(3, 0),
    )
    first_split = len(rows) // 4
    second_split = len(rows) * 5 // 8
    input_dir = write_inputs(
        tmp_path / "input", **{**tables, source: rows[:first_split]}
    )
    run_job(spark, input_dir)
    append_rows(input_dir, source, rows[second_split:])
    append_rows(input_dir, source, rows[first_split:second_split])
    with stop_after(commits_before_stop):
        run_job(spark, input_dir)

    assert_matches_reference_sql(run_job(spark, input_dir), job, input_dir)


def test_month_split_across_batches_keeps_high_water_mark_without_rereading_reviews(
    spark, tmp_path
):
    def make_review(product_id, review_month_day, load_month_day):
        timestamps = {
            "review_time": datetime(2024, *review_month_day),
            "_loaded_at": datetime(2024, *load_month_day),
        }
        return make_raw_review(
            f"{product_id}{review_month_day}", asin=product_id, **timestamps
        )

    run_job = get_all_jobs()["stream_refresh_products_by_mark"]
    output_dir = tmp_path / "output"
    input_dir = write_inputs(
        tmp_path / "input",
        raw_reviews=[
            make_review("a", (1, 9), (1, 9)),
            make_review("b", (2, 8), (2, 9)),
        ],
    )
    run_job(spark, input_dir, str(output_dir))
    for data_file in output_dir.glob("*/received_reviews/data/*/*.parquet"):
        data_file.write_bytes(b"corrupted for the test")
    rest_of_month = [
        make_review(product_id, (1, day), (2, 20))
        for product_id, day in (("a", 8), ("b", 1), ("c", 9))
    ]
    append_rows(input_dir, "raw_reviews", rest_of_month)

    mart_df = run_job(spark, input_dir, str(output_dir)).selectExpr(
        "product_id", "review_count", "month(refreshed_month)"
    )
    assert to_sorted_tuples(mart_df) == [("a", 1, 1), ("b", 2, 2), ("c", 1, 2)]


def test_running_stream_loads_files_regardless_of_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_gzip(landing_dir / "New.jsonl.gz", [make_review_line("a")])
    old_file = tmp_path / "Old.jsonl.gz"
    write_gzip(old_file, [make_review_line("a")])
    os.utime(old_file, (1e9, 1e9))
    loader = load_arriving_files(watch_folder(spark, str(landing_dir)), warehouse)
    query = runner.start(spark, loader, processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        old_file.rename(landing_dir / old_file.name)
        # The first call may return based on a directory listing taken before the file was moved.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert to_sorted_tuples(warehouse.raw.read().select("category")) == [
        ("new",),
        ("old",),
    ]


def test_watched_folder_is_loaded_incrementally(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_gzip(
        landing_dir / "monday" / "Gift_Cards.jsonl.gz",
        [make_review_line("a", rating=1)],
    )
    loader = load_arriving_files(watch_folder(spark, str(landing_dir)), warehouse)
    runner.run_available_now(spark, loader)
    write_gzip(
        landing_dir / "tuesday" / "Gift_Cards.jsonl.gz",
        [make_review_line("a", rating=2), make_review_line("b", rating=3)],
    )
    write_gzip(
        landing_dir / "tuesday" / "Books.jsonl.gz",
        [make_review_line("c"), "a corrupted line, made up for the test"],
    )
    runner.run_available_now(spark, loader)

    stored_df = warehouse.raw.read().select("category", "review_id", "overall_rating")
    assert to_sorted_tuples(stored_df) == [
        ("gift_cards", "a", 1.0),
        ("gift_cards", "b", 3.0),
    ]
    assert to_sorted_tuples(
        warehouse.rejected_files.read().select("file_name", "first_bad_line")
    ) == [("Books.jsonl.gz", 2)]
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in runner.STATE_STORE_CONF
    )
