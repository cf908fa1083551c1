"""Helpers for building small test inputs and comparing results."""

import gzip
import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmill.operators import joins
from starmill.plans.sql import load_statement
from starmill.schemas import INPUT_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a flat DDL schema."""
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_raw_review(review_id, **overrides):
    """Return a synthetic raw review with default values and optional column overrides."""
    return {
        "review_id": review_id,
        "asin": "P1",
        "user_id": review_id,
        "review_text": "fine",
        "overall_rating": 5.0,
        "review_time": datetime(2024, 1, 1),
        "helpful_vote": 0,
        "verified_purchase": True,
        "images": "[]",
        "_loaded_at": datetime(2024, 1, 2),
        "_source_file": "Gift_Cards.jsonl.gz",
        "category": "gift_cards",
        **overrides,
    }


def make_review_line(user_id, **overrides):
    """Return a synthetic review as a JSON line."""
    return json.dumps(
        {
            "user_id": user_id,
            "asin": "P1",
            "rating": 5.0,
            "timestamp": 1588687728923,
            **overrides,
        }
    )


def write_gzip(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(line + "\n" for line in lines).encode()))


def write_inputs(folder, **tables):
    """Write each input table as an appendable Parquet directory. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def append_rows(folder, table_name, rows):
    table_folder = Path(folder) / f"{table_name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_folder.iterdir()))
    pq.write_table(
        create_arrow_table(rows, INPUT_SCHEMAS[table_name]),
        table_folder / f"part-{part_index}.parquet",
    )


def run_reference_sql(job, input_dir):
    """Run the job's reference SQL on the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.register(name, pq.read_table(f"{input_dir}/{name}.parquet"))
        return connection.sql(load_statement(job)).to_arrow_table()


def assert_matches_reference_sql(result_df, job, input_dir):
    """Assert that the result has the same columns, types and rows as the job's reference SQL output."""
    actual = result_df.toArrow()
    expected = run_reference_sql(job, input_dir)
    assert expected.num_rows, "the input gives this job nothing to get wrong"
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists have the same rows in any order, comparing floats to nine digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def to_sorted_tuples(rows):
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=_sort_key
    )


@contextmanager
def planned_as_if_large(spark):
    """Force large-data plans: disable auto-broadcast and partition coalescing, and lower the hot key threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        with patch.object(joins, "ROWS_PER_SLICE", 5):
            yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
