"""Tests that shards are balanced by row count and stratified by source."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from starmill.llm.sharding import assign_shards, write_shards
from starmill.session import temporary_settings
from tests.llm.support import conflicting_columns_preserved, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
MIXTURE = {"hot": 600, "middle": 283, None: 96, "rare": 24}


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [source for source, size in MIXTURE.items() for _ in range(size)]
    return create_df(
        spark,
        [(doc_id, source, f"text {doc_id}") for doc_id, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def assert_shards_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(corpus, as_if_large):
    rows = assign_shards(corpus, 8).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    for shard in range(8):
        shard_counts = Counter(row.source for row in rows if row.shard == shard)
        first_half_counts = Counter(
            row.source for row in rows if row.shard == shard and row.slot < 63
        )
        for source, size in MIXTURE.items():
            assert (
                abs(shard_counts[source] - size / 8) <= 2
                and abs(first_half_counts[source] - size / 16) <= 2
            )


def test_assignment_depends_on_seed_but_not_partitioning(spark, corpus):
    baseline = to_sorted_tuples(assign_shards(corpus, 8))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_sorted_tuples(assign_shards(corpus.repartition(5), 8)) == baseline
    reassigned = set(to_sorted_tuples(assign_shards(corpus, 8, seed=1))) - set(baseline)
    assert len(reassigned) > 0.9 * len(baseline)


def test_shard_files_are_sorted_by_slot(corpus, tmp_path):
    written_df = write_shards(corpus, str(tmp_path / "shards"), 3)
    assert to_sorted_tuples(
        written_df.select(*corpus.columns, "shard", "slot")
    ) == to_sorted_tuples(assign_shards(corpus, 3))
    files = sorted((tmp_path / "shards" / "shard=1").glob("part-*"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_handles_nulls_duplicates_long_texts_and_more_shards_than_rows(spark, tmp_path):
    rows = [
        (None, None, None),
        (None, None, None),
        (1, "a", ""),
        (1, "a", ""),
        (2, "", "long " * 1_000_000),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "shard", "SLOT"
    )
    written_rows = write_shards(documents_df, str(tmp_path / "shards"), 8).collect()
    assert_shards_balanced_and_contiguous(written_rows, 8)
    assert to_sorted_tuples(row[:3] for row in written_rows) == to_sorted_tuples(
        rows
    ) and conflicting_columns_preserved(written_rows)
