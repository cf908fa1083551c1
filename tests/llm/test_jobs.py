"""Tests for the corpus jobs against their reference SQL and on empty tables."""

import duckdb
import pytest

from starmill.llm import __main__ as command_line
from starmill.llm import jobs, statements
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    jobs.archive_pages: statements.ARCHIVE_PAGES_SQL,
    jobs.strip_boilerplate: statements.STRIP_BOILERPLATE_SQL,
    jobs.cut_repeated_passages: statements.CUT_PASSAGES_SQL,
    jobs.find_contamination: statements.CONTAMINATION_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        f"menu\n\n{generate_text(1, 14)}\r\nTwo words",
    ] * 5
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, None, "site" if doc_id % 7 else None, 0)
            for doc_id, text in enumerate(texts, -9)
        ],
        benchmark=[
            (9, generate_text(1, 12)),
            (10, generate_text(1, 25)),
            (11, "two words"),
            (12, None),
            (13, "?!"),
        ],
        pages=[(page_id, text, text) for page_id, text in enumerate(texts, -9)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, folder):
    input_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table()
    actual = job(spark, input_dir).select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_shard_documents_reports_sizes_and_checksums(spark, tmp_path):
    documents = [
        (1, None, None, None, None),
        (2, "123456789", "en", "a", 9),
        (3, "é", "", "a", 1),
    ]
    input_dir = write_corpus(tmp_path, documents=documents)
    manifest_df = jobs.shard_documents(spark, input_dir).select(
        "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    )
    expected = [(1, 1, 0), (2, 10, 0xCBF43926), (3, 3, 0x0E048D3E)]
    assert_same_rows(manifest_df, [(*row, "rows", 0, None) for row in expected])


def test_job_runs_from_command_line(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_dir = str(tmp_path / "files")
    manifest_dir = str(tmp_path / "listing")
    command_line.main(
        [
            "shard_documents",
            "--input",
            odd_dir,
            "--output",
            output_dir,
            "--save",
            manifest_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == spark.read.parquet(manifest_dir).count()
        == 65
    )
