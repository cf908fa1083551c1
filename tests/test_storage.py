"""Tests that table commits are atomic, scratch data uses shared storage, and cleanup preserves unrelated files."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmill.functions.times import EPOCH, MICROSECOND
from starmill.storage import table as table_module
from starmill.storage.locations import Location
from starmill.storage.scratch import (
    ScratchScope,
    materialize,
    get_shared_folder,
    used_up,
)
from starmill.storage.table import FILE_NAME_COLUMN, Table
from starmill.storage.warehouse import Target
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    to_sorted_tuples,
)

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, key=["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA).coalesce(1)


def test_table_with_schema_is_empty_before_first_write(spark, table):
    assert table.is_empty() and table.version == 0
    assert (
        table.read().dtypes
        == spark.sql(table.as_sql()).dtypes
        == [("key", "string"), ("value", "int")]
    )


def test_table_without_schema_cannot_be_read_before_first_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.upsert])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.replace(rows(("a", 1)), step=1)
    value_col = F.when(F.col("id") < 3, 0).otherwise(F.raise_error("made-up failure"))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("string").alias("key"), value_col.alias("value")
    )
    with pytest.raises(Exception, match="made-up failure"):
        write(table, failing_df, step=2)
    assert (to_sorted_tuples(table.read()), table.notes) == ([("a", 1)], {"step": 1})


def test_upserts_remain_correct_across_auto_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PENDING_UPSERTS", 3)
    expected = {}
    for step, keys in enumerate(
        [["a", "b", None], ["a"], [None, "c"], ["a", "c"], ["d"], ["a", None]]
    ):
        batch = dict.fromkeys(keys, step)
        assert_same_rows(table.upsert(rows(*batch.items())), batch.items())
        expected |= batch
        assert_same_rows(Table(table.spark, table.path).read(), expected.items())
        assert_same_rows(table.spark.sql(table.as_sql()), expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_compaction_merges_appends_and_upserts_and_preserves_metadata(table, rows):
    table.append(rows(("a", 1)), batch_id=0)
    table.upsert(rows(("a", 2)))
    table.append(rows(("b", 1)))
    assert to_sorted_tuples(table.append(rows(("c", 1)))) == [("c", 1)]
    table.compact()
    assert (to_sorted_tuples(table.read()), table.notes) == (
        [("a", 2), ("b", 1), ("c", 1)],
        {"batch_id": 0},
    )
    assert len(table.unused_folders()) == 4


def test_upsert_writes_only_its_batch(table, rows):
    base_files = set(table.replace(rows(("a", 1), ("b", 1))).inputFiles())
    assert table.upsert(rows(("a", 2))).count() == 1
    assert base_files < set(table.read().inputFiles())


def test_empty_batch_creates_no_commit(table, rows):
    table.replace(rows(("a", 1)))
    table.append(rows())
    table.upsert(rows())
    assert (table.version, table.unused_folders()) == (1, [])


def test_external_data_is_neither_copied_nor_modified(spark, table, rows, tmp_path):
    source_path = str(tmp_path / "source")
    rows(("a", 1), ("b", 1)).write.parquet(source_path)
    table.adopt(source_path)
    table.append(rows(("c", 2)))
    assert to_sorted_tuples(table.read(adopted=False)) == [("c", 2)]
    assert_same_rows(spark.sql(table.as_sql()), table.read())
    table.upsert(rows(("a", 3)))
    assert to_sorted_tuples(spark.sql(table.as_sql())) == [("a", 3), ("b", 1), ("c", 2)]
    assert to_sorted_tuples(spark.read.parquet(source_path)) == [("a", 1), ("b", 1)]


def test_partition_values_round_trip_and_support_pruning(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by="key")
    edge_cases = [
        ("", 1),
        ("007", 2),
        ("a/b=c%20 +", 3),
        ("Bücher", 4),
        ("карты" * 30, 6),
        ("卡" * 90, 7),
        ("n" * 300, 8),
    ]
    table.append(rows(*edge_cases))
    table.append(rows(("007", 5)))
    assert_same_rows(table.read(), [*edge_cases, ("007", 5)])
    assert_same_rows(spark.sql(table.as_sql()), table.read())
    pruned_df = table.read(only=["007", "卡" * 90])
    assert to_sorted_tuples(pruned_df.select("value")) == [
        (2,),
        (5,),
        (7,),
    ] and "PartitionFilters: []" not in get_executed_plan(pruned_df)


def test_files_are_replaced_in_single_commit(spark, table, rows):
    table.append(rows(("a", 1), ("b", 1)).repartitionByRange(2, "key"))
    for key, expected, unused_count in [
        ("a", [("a", 2), ("b", 1)], 0),
        ("b", [("a", 2), ("b", 2)], 1),
    ]:
        table.append(
            rows((key, 2)),
            instead_of=table.read()
            .filter(F.col("key") == key)
            .select(FILE_NAME_COLUMN)
            .first(),
        )
        assert (
            to_sorted_tuples(table.read())
            == to_sorted_tuples(spark.sql(table.as_sql()))
            == expected
        )
        assert len(table.unused_folders()) == unused_count
    assert to_sorted_tuples(table.read(version=1)) == [("a", 1), ("b", 1)]


def test_high_water_mark_is_monotonic_until_table_is_replaced(spark, tmp_path):
    table = Table(spark, str(tmp_path), mark_by="at")
    early = datetime(2024, 1, 1)
    late = datetime(2024, 3, 10, 2, 30, 0, 120000)
    high_water_marks = []
    for write, timestamp in [
        (table.append, None),
        (table.append, late),
        (table.append, early),
        (table.replace, early),
    ]:
        write(create_df(spark, [(timestamp,)], "at timestamp_ntz"))
        high_water_marks.append(table.high_water_mark)
    assert high_water_marks == [
        None,
        *((timestamp - EPOCH) // MICROSECOND for timestamp in (late, late, early)),
    ]


def test_superseded_folders_are_listed_but_not_deleted(table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    (unused_folder,) = table.unused_folders()
    assert to_sorted_tuples(table.spark.read.parquet(unused_folder)) == [("a", 1)]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path / "note"))
    location.create_text("first é")
    with pytest.raises(FileExistsError):
        location.create_text("second")
    assert location.read_text() == "first é"


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with ScratchScope(spark) as scratch:
        materialized_df, metrics = scratch.keep_measured(
            rows(("a", 1), ("b", 2)), total=F.sum("value")
        )
        assert metrics == {"total": 3} and all(
            str(checkpoint_dir) in path for path in materialized_df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_context_exit_removes_only_scratch_data_created_inside_it(spark, table, rows):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(rows(("a", 1)))
    paths_before = set(checkpoint_dir.iterdir())
    with used_up(spark):
        table.replace(materialize(existing_df))
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(materialize(existing_df))
        == [("a", 1)]
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    ("target", "layer", "namespace"),
    [
        ("dev", "core", "base_core"),
        ("prod", " core ", "core"),
        ("prod", None, "base"),
        ("Prod", "core", "base_core"),
    ],
)
def test_namespaces(target, layer, namespace):
    assert Target(target, "base").namespace(layer) == namespace


def test_commits_from_another_table_instance_are_visible(spark, tmp_path):
    reader, writer = (Table(spark, str(tmp_path / "table"), "id int") for _ in range(2))
    total_commits = 0
    for new_commits in (0, 1, 1, 2, 3, 5, 8):
        for _ in range(new_commits):
            total_commits += 1
            writer.annotate(made=total_commits)
        assert (reader.version, reader.notes.get("made", 0)) == (
            total_commits,
            total_commits,
        )
    reader.read(version=2)
    assert reader.version == total_commits


def test_metadata_is_cached_while_table_is_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "id int")
    table.annotate(colour="red")
    table.notes["colour"] = "blue"
    with patch.object(Location, "read_text", side_effect=AssertionError("read again")):
        assert table.notes == {"colour": "red"}
