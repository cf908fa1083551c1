"""Tests for ingesting files into the raw table. All files, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import os
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from starmill.ingestion import arrivals, ledger, loading
from starmill.plans import ingestion as jobs
from starmill.schemas import FILE_DOWNLOADS_SCHEMA, REVIEW_LINES_SCHEMA
from starmill.sources import gzip_tasks, landing
from starmill.sources.inputs import read_input
from starmill.storage.scratch import materialize
from starmill.storage.table import Table
from starmill.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    create_df,
    make_review_line,
    to_sorted_tuples,
    write_gzip,
    write_inputs,
)

NOW = datetime(2024, 7, 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing folder"


def ingest_folder(warehouse, folder, **options):
    return loading.ingest(
        warehouse,
        arrivals.read_folder_downloads(warehouse, str(folder)),
        NOW,
        **options,
    )


def compute_content_hash(*lines):
    return hashlib.md5("".join(line + "\n" for line in lines).encode()).hexdigest()


def test_multipart_landing_preserves_content_line_numbers_and_hashes(
    spark, tmp_path, monkeypatch
):
    for name, value in {"LINES_PER_PART": 7, "PACKED_BYTES_PER_TASK": 40}.items():
        monkeypatch.setattr(landing, name, value)
    monkeypatch.setattr(gzip_tasks, "CHUNK_BYTES", 16)
    line_numbers = [-2, 0, *range(1, 30), 33, 34, 90]
    rows = [
        (1, line_no, ["", "é😀\r", "x" * 50][line_no % 3]) for line_no in line_numbers
    ]
    lines = create_df(
        spark, [*reversed(rows), (9, 1, "no such download")], REVIEW_LINES_SCHEMA
    )
    downloads = create_df(
        spark,
        [(1, "a.gz", "url", NOW), (2, "empty.gz", "url", NOW)],
        FILE_DOWNLOADS_SCHEMA,
    )
    content = "".join(text + "\n" for _, _, text in rows).encode()
    expected = [
        (1, hashlib.md5(content).hexdigest(), len(content), len(rows)),
        (2, hashlib.md5().hexdigest(), 0, 0),
    ]

    landed_files = materialize(
        landing.land_downloads(downloads, lines, str(tmp_path / "parts"))
    )
    assert_same_rows(
        landing.read_lines(landed_files).select("download_id", "line_no", "line_text"),
        rows,
    )
    fingerprint_dfs = [
        landing.fingerprint_files(landed_files),
        landing.fingerprint_lines(downloads, lines),
    ]
    monkeypatch.setattr(landing, "MAX_LINES_TO_SORT", 10)
    monkeypatch.setattr(landing, "fits_broadcast", lambda df: False)
    for fingerprints in [*fingerprint_dfs, landing.fingerprint_lines(downloads, lines)]:
        assert (
            to_sorted_tuples(
                fingerprints.select(
                    "download_id", "file_hash", "byte_count", "line_count"
                )
            )
            == expected
        )

    archived_files = materialize(
        landing.archive_files(fingerprint_dfs[0], str(tmp_path / "archive"))
    )
    assert_same_rows(
        landing.read_lines(archived_files).select(
            "download_id", "line_no", "line_text"
        ),
        rows,
    )
    archive_contents = {
        path.name: gzip.decompress(path.read_bytes())
        for path in (tmp_path / "archive").iterdir()
    }
    assert archive_contents == {
        f"{expected[0][1][:8]}_a.gz": content,
        "d41d8cd9_empty.gz": b"",
    }


def test_failed_task_leaves_no_partial_file(tmp_path):
    def failing_batches():
        yield pa.record_batch(
            {"download_id": [1], "first_line": [1], "line": [b"first of two"]}
        )
        raise OSError("made-up loss of an executor")

    with pytest.raises(OSError, match="made-up"):
        list(gzip_tasks.write_parts(failing_batches(), str(tmp_path)))
    assert not list(tmp_path.glob("*.gz"))


def test_archive_sanitizes_path_traversal_and_overlong_file_names(spark, tmp_path):
    downloads = [(1, "/../../up.gz", "url", NOW), (2, "x" * 300 + "up.gz", "url", NOW)]
    jobs.file_fingerprints(
        spark,
        write_inputs(tmp_path / "input", file_downloads=downloads),
        str(tmp_path / "out"),
    )
    assert [path.parent.name for path in tmp_path.rglob("*up.gz")] == [
        "archive",
        "archive",
    ]


def test_archive_preserves_valid_names_and_avoids_version_collisions(spark, tmp_path):
    valid_names = [
        "Gift%20Cards.jsonl.gz",
        "a" + "x" * 242 + ".gz",
        "b" + "x" * 242 + ".gz",
        "Карты: 50%.jsonl.gz",
    ]
    names = [
        *valid_names,
        "a" + "x" * 243 + ".gz",
        "b" + "x" * 243 + ".gz",
        "same.gz",
        "same.gz",
    ]
    line_by_hash_prefix = {}
    for line in map(str, count()):
        if (
            earlier_line := line_by_hash_prefix.setdefault(
                compute_content_hash(line)[:8], line
            )
        ) != line:
            break
    colliding_lines = earlier_line, line
    tables = {
        "file_downloads": [
            (download_id, name, "url", NOW) for download_id, name in enumerate(names)
        ],
        "review_lines": [(6, 1, colliding_lines[0]), (7, 1, colliding_lines[1])],
    }
    fingerprints = jobs.file_fingerprints(
        spark, write_inputs(tmp_path / "input", **tables), str(tmp_path / "out")
    )
    archive_contents = {
        path.name: gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out" / "archive").iterdir()
    }
    assert len(archive_contents) == len(names) and {
        f"{text}\n".encode() for text in colliding_lines
    } < set(archive_contents.values())
    assert {
        row.versioned_name
        for row in fingerprints.filter("download_id NOT IN (4, 5)").collect()
    } < set(archive_contents)


def test_strips_only_valid_version_prefixes_and_lists_skipped_files(warehouse, inbox):
    line = make_review_line("a")
    skipped_files = [
        ".Tools.jsonl.gz",
        "Toys.jsonl",
        "_Books.jsonl.gz",
        "_old/Games.jsonl.gz",
    ]
    for name in [
        "20240630_Books.jsonl.gz",
        f"{compute_content_hash(line)[:8]}_Music.jsonl.gz",
        *skipped_files,
    ]:
        write_gzip(inbox / name, [line])
    ingest_folder(warehouse, inbox)
    assert to_sorted_tuples(warehouse.raw.read().select("category")) == [
        ("20240630_books",),
        ("music",),
    ]
    unprefixed_files = landing.strip_version_prefixes(
        landing.list_folder(warehouse.spark, str(inbox))
    )
    assert to_sorted_tuples(unprefixed_files.select("file_name")) == [
        ("20240630_Books.jsonl.gz",),
        ("Music.jsonl.gz",),
    ]
    assert landing.list_skipped_files(warehouse.spark, str(inbox)) == skipped_files


def test_keeps_years_after_9999_and_reports_timestamp_overflow(
    spark, warehouse, tmp_path
):
    timestamps = [1_700_000_000_000_000, 2**62, None]
    lines = [
        (1, line_no, make_review_line("a", timestamp=millis))
        for line_no, millis in enumerate(timestamps)
    ]
    input_dir = write_inputs(
        tmp_path / "input", file_downloads=[(1, "A.gz", "url", NOW)], review_lines=lines
    )
    reviews = jobs.read_review_files(spark, input_dir, warehouse.root)
    assert to_sorted_tuples(reviews.selectExpr("line_no", "year(review_time)")) == [
        (0, 55_840),
        (1, None),
        (2, None),
    ]
    assert to_sorted_tuples(warehouse.table("unstorable_times").read()) == [
        (1, "A.gz", "url", 1, 2**62)
    ]


def test_invalid_files_are_fully_rejected_without_blocking_valid_files(
    warehouse, inbox
):
    write_gzip(
        inbox / "Good.jsonl.gz",
        [make_review_line("a", rating=1), make_review_line("a", rating=2)],
    )
    write_gzip(
        inbox / "Typo.jsonl.gz",
        [make_review_line("a"), make_review_line("b", rating="five"), "{"],
    )
    (inbox / "Unended.jsonl.gz").write_bytes(
        gzip.compress(make_review_line("a").encode())
    )
    (inbox / "Cut.jsonl.gz").write_bytes((inbox / "Good.jsonl.gz").read_bytes()[:-9])
    (inbox / "Page.jsonl.gz").write_bytes(b"<html>not found</html>")
    (inbox / "Latin.jsonl.gz").write_bytes(gzip.compress(b'{"user_id": "\xe9"}\n'))

    ingest_folder(warehouse, inbox)

    raw_reviews = warehouse.raw.read().select(
        "category", "review_id", "overall_rating", "_source_file", "_loaded_at"
    )
    assert to_sorted_tuples(raw_reviews) == [
        ("good", "a", 1.0, "Good.jsonl.gz", NOW),
        ("unended", "a", 5.0, "Unended.jsonl.gz", NOW),
    ]
    assert to_sorted_tuples(
        warehouse.rejected_files.read().drop("download_id", "source_url", "file_hash")
    ) == [
        ("Cut.jsonl.gz", 1, 1, "malformed"),
        ("Latin.jsonl.gz", 1, 1, "malformed"),
        ("Page.jsonl.gz", 1, 1, "malformed"),
        ("Typo.jsonl.gz", 2, 2, "wrong_type"),
    ]
    pending = ledger.get_pending_versions(warehouse.ledger.read())
    assert_same_rows(
        pending.select("file_name"), warehouse.rejected_files.read().select("file_name")
    )


@pytest.mark.parametrize(
    ("key", "expected"),
    [
        (loading.USER_KEY, [("a", "P1"), ("b", "P1")]),
        (loading.REVIEW_KEY, [("a", "P1"), ("a", "P2"), ("b", "P1")]),
    ],
)
def test_new_file_version_inserts_only_new_keys(warehouse, inbox, key, expected):
    write_gzip(inbox / "Gift_Cards.jsonl.gz", [make_review_line("a")])
    ingest_folder(warehouse, inbox, key=key)
    updated_lines = [
        make_review_line("a", rating=1),
        make_review_line("a", asin="P2"),
        make_review_line("b"),
    ]
    write_gzip(inbox / "Gift_Cards.jsonl.gz", updated_lines)
    ingest_folder(warehouse, inbox, key=key)

    assert (
        to_sorted_tuples(
            warehouse.raw.read().filter("overall_rating = 5").select("user_id", "asin")
        )
        == expected
    )
    assert (
        warehouse.raw.read().count()
        == warehouse.raw.read().select("review_id").distinct().count()
        == len(expected)
    )
    load_metadata = (
        warehouse.raw.read()
        .filter("asin = 'P1'")
        .select("user_id", "_loaded_at", "_load_no")
    )
    assert to_sorted_tuples(load_metadata) == [("a", NOW, 1), ("b", NOW, 2)]
    archived_files = arrivals.read_folder_downloads(warehouse, warehouse.archive_folder)
    ledger_entries = (
        warehouse.ledger.read()
        .filter("loaded_to_dw")
        .select("file_name", "file_hash", "file_path")
    )
    assert_same_rows(
        archived_files.select("file_name", "file_hash", "source_url"), ledger_entries
    )
    assert ledger_entries.count() == 2


def test_rerun_is_idempotent_and_does_not_reread_loaded_files(
    spark, warehouse, tmp_path
):
    tables = {
        "file_downloads": [(1, "A.gz", "url", NOW)],
        "review_lines": [(1, 1, make_review_line("a"))],
    }
    input_dir = write_inputs(tmp_path / "input", **tables)
    first_run = jobs.ingest_review_files(spark, input_dir, warehouse.root).first()
    versions = warehouse.raw.version, warehouse.ledger.version
    (landed_file,) = (tmp_path / "warehouse" / "landing").rglob("*.gz")
    landed_file.write_bytes(b"would be a new, broken version if it were read again")

    second_run = jobs.ingest_review_files(spark, input_dir, warehouse.root).first()

    assert (
        first_run.outcome,
        first_run.rows_added,
        second_run.outcome,
        second_run.rows_added,
    ) == ("loaded", 1, "already_loaded", 0)
    assert (warehouse.raw.version, warehouse.ledger.version) == versions


@pytest.mark.parametrize("commits_before_stop", range(6))
def test_load_recovers_from_interruption_at_any_commit(
    warehouse, inbox, stop_after, commits_before_stop
):
    write_gzip(inbox / "A.jsonl.gz", [make_review_line("a"), make_review_line("b")])
    write_gzip(inbox / "B.jsonl.gz", [make_review_line("a"), ""])
    with stop_after(commits_before_stop):
        ingest_folder(warehouse, inbox)
    assert warehouse.raw.read().count() in (0, 2)

    ingest_folder(Warehouse(warehouse.spark, warehouse.root), inbox)

    assert to_sorted_tuples(loading.get_load_status(warehouse)) == [
        ("a", 2, 2, 1, 0),
        ("b", 0, 0, 0, 1),
    ]


def test_recorded_version_loads_from_archive_after_source_is_overwritten(
    warehouse, inbox
):
    write_gzip(inbox / "A.jsonl.gz", [make_review_line("first")])
    arrivals.archive_and_record(
        warehouse, arrivals.read_folder_downloads(warehouse, str(inbox))
    )
    write_gzip(inbox / "A.jsonl.gz", [make_review_line("the second")])

    ingest_folder(warehouse, inbox)

    assert to_sorted_tuples(loading.get_load_status(warehouse)) == [("a", 2, 2, 2, 0)]


def test_backlog_commits_in_load_order_without_rereading_loaded_or_rejected_files(
    warehouse, inbox, tmp_path
):
    for day, lines in enumerate(
        [
            [make_review_line("a", rating=1)],
            ["{"],
            [make_review_line("a", rating=3), make_review_line("b")],
        ]
    ):
        write_gzip(inbox / f"day {day}" / "A.jsonl.gz", lines)
        os.utime(inbox / f"day {day}" / "A.jsonl.gz", (day * 86_400,) * 2)
    arrivals.archive_and_record(
        warehouse, arrivals.read_folder_downloads(warehouse, str(inbox))
    )
    batches = loading.load_batches(
        warehouse, loading.get_pending_files(warehouse), NOW, group_bytes=1
    )
    for batch in (next(batches), next(batches)):
        (processed_file,) = batch.files.collect()
        write_gzip(
            Path(processed_file.file_path.removeprefix("file:")),
            [make_review_line("read again")],
        )
    assert to_sorted_tuples(loading.get_load_status(warehouse)) == [("a", 1, 1, 1, 2)]

    with patch.object(loading, "parse_files", wraps=loading.parse_files) as parse_spy:
        resumed_load = loading.load_pending(
            Warehouse(warehouse.spark, warehouse.root), NOW, group_bytes=1
        )
        assert (
            loading.load_pending(warehouse, NOW).added.isEmpty()
            and parse_spy.call_count == 1
        )

    assert resumed_load.rejected.count() == 1
    assert to_sorted_tuples(
        warehouse.raw.read().select("user_id", "overall_rating")
    ) == [("a", 1.0), ("b", 5.0)]


def test_lands_only_pending_versions_and_skips_downloads_when_none_are_pending(
    spark, warehouse, tmp_path
):
    lines = [
        (download_id, 1, make_review_line(f"user {download_id}"))
        for download_id in range(3)
    ]
    downloads = [
        (download_id, name, "url", NOW)
        for download_id, name in enumerate(["A.gz", "A.gz", "B.gz"])
    ]
    ledger_entries = [
        ("A.gz", compute_content_hash(lines[1][2]), None, NOW, False, None)
    ]
    input_dir = write_inputs(
        tmp_path / "input",
        file_downloads=downloads,
        review_lines=lines,
        file_ledger=ledger_entries,
    )
    landed_ids = []

    def land_downloads_spy(downloads_df, *args):
        landed_ids.extend(to_sorted_tuples(downloads_df.select("download_id")))
        return landing.land_downloads(downloads_df, *args)

    with patch.object(jobs, "land_downloads", land_downloads_spy):
        assert (
            jobs.load_pending_files(spark, input_dir, warehouse.root).first().user_id
            == "user 1"
        )
    assert landed_ids == [(1,)]
    with patch.object(jobs, "read_downloads", side_effect=AssertionError):
        assert jobs.load_pending_files(spark, input_dir, warehouse.root).isEmpty()


def test_every_line_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    key_columns = ["download_id", "line_no"]
    quarantined = jobs.quarantine_bad_lines(spark, awkward_dir, str(tmp_path)).select(
        key_columns
    )
    accepted = Table(spark, str(tmp_path / "accepted_lines")).read().select(key_columns)
    assert_same_rows(
        accepted.union(quarantined),
        read_input(spark, awkward_dir, "review_lines").select(key_columns),
    )
