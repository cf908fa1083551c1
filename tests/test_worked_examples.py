"""Test jobs against hand-calculated results, covering nulls, ties and boundary values. All input data is synthetic."""

import hashlib
from datetime import date, datetime, timedelta

import pytest

from starmill.plans import get_all_jobs
from tests.support import (
    assert_same_rows,
    make_raw_review,
    make_review_line,
    write_inputs,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def make_datetime(month, day):
    return datetime(2024, month, day)


def make_raw_reviews(columns, *rows):
    """Build raw reviews with sequential IDs, overriding the space-separated `columns` with each row's values."""
    return [
        make_raw_review(f"r{i}", **dict(zip(columns.split(), row, strict=True)))
        for i, row in enumerate(rows)
    ]


def make_line_rows(lines_by_download):
    return [
        (download_id, line_number, line)
        for download_id, lines in lines_by_download.items()
        for line_number, line in enumerate(lines, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: get_all_jobs()[job_name](
        spark, write_inputs(tmp_path, **tables)
    )


def test_file_version_diff(run):
    null_key_fields = {"asin": None, "timestamp": None}
    lines_by_download = {
        2: [
            make_review_line("same", **null_key_fields),
            make_review_line("edited"),
            make_review_line("gone"),
            make_review_line("votes"),
        ],
        3: [
            make_review_line("same", **null_key_fields, helpful_vote=0, rating=5),
            make_review_line("same", **null_key_fields, rating=1),
            make_review_line("edited", title=""),
            make_review_line("gone", timestamp=1588687728924),
            make_review_line("votes", helpful_vote=None),
            "not JSON",
        ],
    }
    downloads = [
        (3, "a.gz", "one", make_datetime(1, 1)),
        (2, "a.gz", "one", make_datetime(1, 1)),
        (1, "a.gz", "one", make_datetime(1, 2)),
    ]
    downloads += [(4, "a.gz", "two", make_datetime(1, 3))]
    result_df = run(
        "file_version_diff",
        file_downloads=downloads,
        review_lines=make_line_rows(lines_by_download),
    )
    assert_same_rows(result_df, [(3, 2, 1, 1, 2, 1), (1, 3, 0, 4, 0, 0)])


def test_product_dimension_history(run):
    rows = make_raw_reviews(
        "asin _loaded_at category parent_asin",
        ("P", make_datetime(1, 1), "gift_cards", None),
        ("P", make_datetime(1, 1), "gift_cards", "F"),
        ("P", make_datetime(1, 2), "gift_cards", "F"),
        ("P", make_datetime(1, 2) + ONE_MICROSECOND, "gift_cards", "A"),
        ("P", make_datetime(1, 2) + ONE_MICROSECOND, "digital_music", None),
        ("P", make_datetime(1, 3), "digital_music", None),
        ("P", make_datetime(1, 4), "gift_cards", "F"),
        (None, make_datetime(1, 1), "gift_cards", "F"),
    )
    expected = [
        (
            "P",
            make_datetime(1, 1),
            make_datetime(1, 2) + ONE_MICROSECOND,
            "gift_cards",
            "F",
        ),
        (
            "P",
            make_datetime(1, 2) + ONE_MICROSECOND,
            make_datetime(1, 4),
            "digital_music",
            None,
        ),
        ("P", make_datetime(1, 4), None, "gift_cards", "F"),
    ]
    assert_same_rows(run("product_dimension_history", raw_reviews=rows), expected)


def test_load_volume_anomalies(run):
    # The 14-day baseline has a mean of 4 and a sum of squared deviations of 52, so its sample standard deviation is 2.
    baseline = [8, 0, 7, 1, 5, 3, 4, 4, 4, 4, 4, 4, 4, 4]
    volumes = {
        "at_limit": [*baseline, 10],
        "beyond": [*baseline, 11],
        "constant": [1] * 14 + [50],
    }
    daily_counts = [
        (category, make_datetime(1, day), row_count)
        for category in volumes
        for day, row_count in enumerate(volumes[category], 1)
    ]
    rows = [
        (category, loaded_at, None)
        for category, loaded_at, row_count in daily_counts
        for _ in range(row_count)
    ]
    result_df = run(
        "load_volume_anomalies",
        raw_reviews=make_raw_reviews("category _loaded_at asin", *rows),
    )
    expected = [
        ("at_limit", date(2024, 1, 2), 0, None, None, False),
        ("at_limit", date(2024, 1, 15), 10, 4.0, 2.0, False),
        ("beyond", date(2024, 1, 2), 0, None, None, False),
        ("beyond", date(2024, 1, 15), 11, 4.0, 2.0, True),
        ("constant", date(2024, 1, 15), 50, 1.0, 0.0, False),
    ]
    assert_same_rows(
        result_df.filter("baseline_mean IS NOT NULL OR rows_loaded = 0"), expected
    )
    assert result_df.count() == 45


def test_late_reviews_by_day(run):
    watermark = make_datetime(1, 1)
    rows = make_raw_reviews(
        "asin review_time _loaded_at",
        ("P", watermark, make_datetime(2, 1)),
        ("P", watermark - ONE_MICROSECOND, make_datetime(2, 2) - ONE_MICROSECOND),
        (None, make_datetime(12, 1), make_datetime(2, 1)),
        ("P", watermark, make_datetime(2, 2)),
        ("P", watermark - ONE_MICROSECOND, make_datetime(2, 2)),
        ("P", watermark - ONE_MICROSECOND, make_datetime(2, 2)),
        ("p", watermark - ONE_MICROSECOND, make_datetime(2, 2)),
        ("Q", None, make_datetime(2, 2)),
    )
    expected = [
        (date(2024, 2, 1), None, 2, 0, 0, 0),
        (date(2024, 2, 2), watermark, 5, 3, 1, 2),
    ]
    assert_same_rows(run("late_reviews_by_day", raw_reviews=rows), expected)


def test_incremental_drift_audit(run):
    before_cutoff = make_datetime(6, 1) - ONE_MICROSECOND
    at_cutoff = make_datetime(6, 1)
    watermark = make_datetime(5, 1)
    rows = make_raw_reviews(
        "asin review_time _loaded_at",
        ("cut", watermark - ONE_MICROSECOND, before_cutoff),
        ("cut", watermark, before_cutoff),
        ("cut", watermark, at_cutoff),
        ("behind", watermark - ONE_MICROSECOND, before_cutoff),
        ("behind", watermark - ONE_MICROSECOND, at_cutoff),
        ("undated", None, at_cutoff),
        ("timely", make_datetime(5, 2), at_cutoff),
        (None, make_datetime(12, 1), before_cutoff),
    )
    expected = [
        ("cut", 2, 3, "truncated"),
        ("behind", 1, 2, "stale"),
        ("undated", 0, 1, "missing"),
    ]
    assert_same_rows(run("incremental_drift_audit", raw_reviews=rows), expected)


def test_ledger_backlog(run):
    valid_md5, invalid_md5, empty_md5 = (
        hashlib.md5(text.encode()).hexdigest()
        for text in (make_review_line("a") + "\n", "{\n", "")
    )
    lines_by_download = {
        1: [make_review_line("a")],
        2: [make_review_line("a")],
        3: ["{"],
        4: [],
    }
    ledger_entries = [
        ("A.gz", valid_md5, None, make_datetime(1, 3), False, None),
        ("A.gz", empty_md5, None, make_datetime(1, 2), False, None),
        ("A.gz", invalid_md5, None, make_datetime(1, 4), False, None),
        ("a.gz", valid_md5, None, make_datetime(1, 5), False, None),
        ("A.gz", "0" * 32, None, make_datetime(1, 1), True, None),
    ]
    downloads = [
        (download_id, "A.gz", "url", make_datetime(2, 1))
        for download_id in lines_by_download
    ]
    result_df = run(
        "ledger_backlog",
        file_downloads=downloads,
        review_lines=make_line_rows(lines_by_download),
        file_ledger=ledger_entries,
    )
    expected = [
        ("a", "ready", 2, make_datetime(1, 2)),
        ("a", "rejected", 1, make_datetime(1, 4)),
        ("a", "no_download", 1, make_datetime(1, 5)),
    ]
    assert_same_rows(result_df, expected)


def test_rejected_file_report(run):
    lines_by_download = {
        1: [make_review_line("a", helpful_vote=2**31 - 1, rating=None)],
        2: [make_review_line("a"), make_review_line("a", helpful_vote=2**31), "", ""],
        3: [make_review_line(None, rating="also wrong")],
        9: ["bad, but of no download"],
    }
    downloads = [
        (download_id, "A.gz", "url", make_datetime(1, 1))
        for download_id in (1, 2, 3, 4)
    ]
    result_df = run(
        "rejected_file_report",
        file_downloads=downloads,
        review_lines=make_line_rows(lines_by_download),
    )
    assert_same_rows(
        result_df,
        [
            (2, "A.gz", "url", 3, 2, "wrong_type"),
            (3, "A.gz", "url", 1, 1, "no_user_id"),
        ],
    )


def test_check_resent_reviews(run):
    rows = make_raw_reviews(
        "user_id asin review_time category _loaded_at",
        ("u", "P", make_datetime(1, 1), "gift_cards", make_datetime(2, 1)),
        ("u", "P", make_datetime(1, 1), "gift_cards", make_datetime(2, 1)),
        ("u", "P", make_datetime(1, 1), "digital_music", make_datetime(3, 1)),
        (
            "u",
            "P",
            make_datetime(1, 1) + timedelta(seconds=1),
            "gift_cards",
            make_datetime(4, 1),
        ),
        ("U", "P", make_datetime(1, 1), "gift_cards", make_datetime(4, 1)),
        *[
            ("u", "P", None, "gift_cards", make_datetime(2, 1)),
            ("u", None, make_datetime(1, 1), "gift_cards", make_datetime(2, 1)),
        ]
        * 2,
    )
    assert_same_rows(
        run("check_resent_reviews", raw_reviews=rows),
        [("u", "P", make_datetime(1, 1), 3, make_datetime(2, 1), make_datetime(3, 1))],
    )


def test_check_review_times(run):
    loaded_at = make_datetime(1, 2)
    load_epoch_seconds = 1_704_153_600
    misparsed_time = datetime(1970, 1, 20, 17, 22, 33)
    rows = make_raw_reviews(
        "unix_review_time review_time",
        (load_epoch_seconds, misparsed_time),
        (load_epoch_seconds + 1, misparsed_time),
        (load_epoch_seconds * 1000, loaded_at),
        (load_epoch_seconds * 1000 + 1000, loaded_at + timedelta(seconds=1)),
        (None, None),
        (2**62, None),
    )
    expected = [
        ("r0", misparsed_time, "sent_in_seconds", loaded_at),
        ("r3", loaded_at + timedelta(seconds=1), "after_load", None),
        ("r5", None, "out_of_range", None),
    ]
    assert_same_rows(
        run("check_review_times", raw_reviews=rows).drop("category"), expected
    )


def test_column_fill_by_month(run):
    rows = [
        ("", make_datetime(1, 1)),
        (None, make_datetime(2, 1) - ONE_MICROSECOND),
        ("a", make_datetime(2, 1)),
        (None, make_datetime(2, 1)),
        (None, make_datetime(5, 9)),
    ]
    fill_rates_df = run(
        "column_fill_by_month",
        raw_reviews=make_raw_reviews("summary _loaded_at", *rows),
    )
    result_df = fill_rates_df.filter("column_name = 'summary'").drop(
        "category", "column_name"
    )
    assert_same_rows(
        result_df,
        [
            (make_datetime(1, 1), 2, 1, 0.5, None),
            (make_datetime(2, 1), 2, 1, 0.5, 0.0),
            (make_datetime(5, 1), 1, 0, 0.0, -0.5),
        ],
    )


def test_run_health_by_week(run):
    def make_run_log_entry(
        run_id, started_at, status, models_errored, tests_run, tests_failed
    ):
        counts = {
            "models_errored": models_errored,
            "tests_run": tests_run,
            "tests_failed": tests_failed,
        }
        return {
            "run_id": str(run_id),
            "run_timestamp": started_at,
            "target_name": "dev",
            "run_status": status,
            **counts,
        }

    monday = make_datetime(1, 8)
    runs = [
        (monday - ONE_MICROSECOND, "success", 0, 0, 0),
        (monday, "error", 2, 30, 4),
        (monday, None, None, 10, None),
    ]
    runs += [(None, "error", None, None, None)]
    result_df = run(
        "run_health_by_week",
        run_log=[
            make_run_log_entry(run_id, *fields) for run_id, fields in enumerate(runs)
        ],
    )
    expected = [
        (date(2024, 1, 1), 1, 0, 0, None),
        (date(2024, 1, 8), 2, 1, 2, 0.1),
        (None, 1, 1, None, None),
    ]
    assert_same_rows(result_df.drop("target_name"), expected)
