"""Boundary and edge case tests for column functions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from starmill.functions import classes, file_names, statistics, times
from starmill.functions.quoting import quote_name, quote_text
from tests.support import create_df


def apply_to_values(spark, function, data_type, values):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            classes.sentiment,
            "double",
            {
                -1: "negative",
                2: "negative",
                2.5: "neutral",
                4: "positive",
                None: "neutral",
            },
        ),
        (
            classes.reviewer_type,
            "int",
            {
                3: "casual_reviewer",
                4: "active_reviewer",
                10: "active_reviewer",
                11: "power_reviewer",
            },
        ),
        (
            classes.impact_class,
            "double",
            {
                0.1: "low_impact",
                0.3: "medium_impact",
                0.31: "high_impact",
                None: "low_impact",
            },
        ),
    ],
)
def test_classification_boundaries(spark, function, kind, expected):
    assert apply_to_values(spark, function, kind, expected) == expected


def test_extracts_category_from_file_name(spark):
    expected = {
        "meta_Gift_Cards.jsonl.gz": "gift_cards",
        "META_x.jsonl": "meta_x",
        "a.b/meta_c_meta_d.e.jsonl.gz": "c_d.e",
        "plain": "plain",
        "x.gz.gz": "x",
        "x.jsonl.GZ": "x.jsonl",
        "x.jsonl.gz\n": "x.jsonl",
        "..jsonl.gz": "..jsonl",
        "meta_.jsonl": "",
        "folder/.gz": "unknown",
        "": "unknown",
    }
    assert (
        apply_to_values(spark, file_names.file_category, "string", expected) == expected
    )


def test_versioned_name_round_trips(spark):
    def round_trip(name):
        return file_names.strip_version_prefix(
            file_names.versioned_name(name, F.md5(name)), F.md5(name)
        )

    names = ["", "Gift_Cards.jsonl.gz", "0123abcd_looks_versioned"]
    assert apply_to_values(spark, round_trip, "string", names) == {
        name: name for name in names
    }


def test_epoch_millis_are_truncated_toward_zero(spark):
    expected = {
        1588687728923: datetime(2020, 5, 5, 14, 8, 48),
        -1999: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert (
        apply_to_values(spark, times.from_epoch_millis, "bigint", expected) == expected
    )


def test_time_functions_handle_full_timestamp_range(spark):
    def round_trip(millis):
        return times.epoch_micros(times.from_epoch_millis(millis))

    max_seconds = 9_223_372_036_854
    expected = {
        1_700_000_000_000_000: 1_700_000_000_000_000_000,
        max_seconds * 1000 + 1000: None,
        -max_seconds * 1000 - 1000: None,
    }
    expected |= {
        max_seconds * 1000 + 999: max_seconds * 10**6,
        -max_seconds * 1000 - 999: -max_seconds * 10**6,
    }
    assert apply_to_values(spark, round_trip, "bigint", expected) == expected
    earliest, latest = (
        times.from_epoch_micros(seconds * 10**6)
        for seconds in (-max_seconds, max_seconds)
    )
    extremes = spark.range(1).select(
        times.elapsed_units(earliest, latest, times.SECOND), times.month_start(earliest)
    )
    assert tuple(extremes.first()) == (2 * max_seconds, None)


def test_elapsed_units_counts_whole_periods_across_dst_transition(spark):
    start = times.timestamp_literal(datetime(2024, 3, 9, 23))
    expected = {
        datetime(2024, 3, 11, 1): 1,
        datetime(2024, 3, 10, 23): 1,
        datetime(2024, 3, 10, 22, 59, 59, 9): 0,
    }
    assert (
        apply_to_values(
            spark,
            lambda end: times.elapsed_units(start, end, times.DAY),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_shift_month_crosses_year_boundaries():
    assert times.shift_month(datetime(2024, 1, 31, 5), -2) == datetime(2023, 11, 1)
    assert times.shift_month(datetime(2024, 12, 1), 1) == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (2, 4), (3, 6), (9, None), (None, 0)], 1.0),
        ([(1, 1), (2, 3), (3, 2)], 0.5),
        ([(0.1, vote) for vote in range(99)] + [(5, None)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_correlation_is_null_where_undefined(spark, pairs, expected):
    df = create_df(spark, pairs, "x double, y int")
    assert df.agg(statistics.correlation(F.col("x"), F.col("y"))).first()[0] == expected


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    text = "it's a \\ `back` tick"
    assert spark.sql(
        f"SELECT {quote_text(text)} AS {quote_name(text)}"
    ).first().asDict() == {text: text}
