"""Tests for parsing review JSON lines. All lines, including the malformed ones, are synthetic."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from starmill.ingestion.profiling import profile_json_keys
from starmill.sources.review_json import (
    WHOLE_KEYS,
    parse_valid_lines,
    parse_lines,
    unnest_images,
)
from starmill.sources.strict_json import with_json_record
from starmill.storage.scratch import materialize
from tests.support import get_executed_plan, create_df, to_sorted_tuples


def create_lines_df(spark, lines):
    return create_df(spark, [(line,) for line in lines], "line_text string")


def parse_single_line(spark, line):
    return parse_lines(create_lines_df(spark, [line])).first()


def test_each_line_gets_first_matching_rejection_reason(spark):
    valid = '{"user_id": "u"}'
    malformed = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        f"[{valid}]",
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"{valid}] x",
    ]
    malformed += [
        "{'user_id': 'u'}",
        '{"user_id": "u",}',
        '{"user_id": "u", "rating": NaN}',
        '{"user_id": "a\tb"}',
    ]
    malformed += [f'{valid},{{"_end": 0}}]', '{"user_id": "u", "unknown": [1, }']
    invalid_values = {
        "rating": ['"5"', "true", "[5]", '{"a": 1, "a": 2}', "1e999"],
        "timestamp": ["1.5", str(2**63), '"null"'],
        "helpful_vote": [str(2**31), str(-(2**31) - 1), "0.5"],
        "verified_purchase": ['"true"', "1"],
    }
    valid_values = {
        "rating": ["0", "-7.25", "null"],
        "timestamp": [str(2**63 - 1)],
        "helpful_vote": ["3.0", "1e3"],
    }

    def build_lines(values_by_key):
        return [
            f'{{"user_id": "u", "{key}": {value}}}'
            for key in values_by_key
            for value in values_by_key[key]
        ]

    expected = {
        **dict.fromkeys(malformed, "malformed"),
        **dict.fromkeys(
            ["{}", '{"user_id": null, "rating": "x"}', '{"USER_ID": "u"}'], "no_user_id"
        ),
        **dict.fromkeys(build_lines(invalid_values), "wrong_type"),
        **dict.fromkeys(
            [f" {valid}\r", '{"user_id": ""}', *build_lines(valid_values)], None
        ),
    }
    assert (
        dict(
            parse_lines(create_lines_df(spark, expected))
            .select("line_text", "reason")
            .collect()
        )
        == expected
    )


def test_integer_fields_accept_only_exact_integers(spark):
    expected = {
        "2.9999999999999999999": None,
        "1e-20": None,
        "1e-400": None,
        "3." + "0" * 60 + "1": None,
        "1e19": None,
    }
    expected |= {
        "3." + "0" * 2000: 3,
        "-0e99999999999999999999": 0,
        "-12.50E+1": -125,
        "100e-2": 1,
        "0.03e2": 3,
    }
    expected |= {
        "9223372036854775807e0": 2**63 - 1,
        "9223372036854775808e0": None,
        "1e99999999999999999999": None,
    }
    # Occurrences of the key in a string, in a nested object or earlier in the line must be ignored.
    template = r'{"timestamp":1e0, "user_id":"u", "text":"\"timestamp\": 2e0\\", "timestamp":%s, "x":{"timestamp":5e0}}'
    lines_df = create_df(
        spark,
        [(number, template % number) for number in expected],
        "number string, line_text string",
    )
    parsed_df = parse_lines(lines_df)
    actual = {
        row.number: (row.unix_review_time, row.reason)
        for row in parsed_df.drop("review_time").collect()
    }
    assert actual == {
        number: (value, "wrong_type" if value is None else None)
        for number, value in expected.items()
    }


def test_long_review_text_is_not_truncated(spark):
    line_col = F.concat(
        F.lit('{"user_id": "u", "helpful_vote": 1e1, "text": "'),
        F.repeat(F.lit("x"), "size"),
        F.lit('"}'),
    )
    sizes_df = materialize(create_df(spark, [(20_000_100,), (25_000_000,)], "size int"))
    reviews_df = parse_lines(sizes_df.withColumn("line_text", line_col)).select(
        F.length("review_text"), "helpful_vote", "reason"
    )
    assert to_sorted_tuples(reviews_df) == [
        (20_000_100, 10, None),
        (25_000_000, 10, None),
    ]


def test_record_with_invalid_field_is_not_partially_parsed(spark):
    lines_df = create_lines_df(spark, ['{"a": 1, "b": 2}', '{"a": "one", "b": 2}'])
    records_df = with_json_record(
        lines_df, "record", F.col("line_text"), "a: int, b: int"
    )
    assert to_sorted_tuples(records_df.select("record.b")) == [(None,), (2,)]


def test_missing_keys_get_defaults_and_explicit_nulls_are_preserved(spark):
    default_row = parse_single_line(spark, '{"user_id": "u"}')
    null_row = parse_single_line(
        spark,
        '{"user_id": "u", "helpful_vote": null, "verified_purchase": null, "images": null}',
    )
    assert (
        default_row.helpful_vote,
        default_row.verified_purchase,
        default_row.images,
        default_row.asin,
    ) == (0, False, "[]", None)
    assert (null_row.helpful_vote, null_row.verified_purchase, null_row.images) == (
        None,
        None,
        "null",
    )


def test_keys_map_to_columns(spark):
    images = [{"small_image_url": "https://img.example/é", "size": 1.5}]
    record = {
        "user_id": 12,
        "text": 'a "b"\n😀',
        "title": [1],
        "rating": 4,
        "timestamp": 1588687728923,
        "images": images,
    }
    row = parse_single_line(spark, json.dumps(record))
    assert (row.user_id, row.review_text, row.summary, row.overall_rating) == (
        "12",
        'a "b"\n😀',
        "[1]",
        4.0,
    )
    assert (row.unix_review_time, row.review_time) == (
        1588687728923,
        datetime(2020, 5, 5, 14, 8, 48),
    )
    assert json.loads(row.images) == images


def test_duplicate_json_key_uses_last_value(spark):
    line = '{"user_id": null, "user_id": "u", "images": [{"a": 1, "a": 2}], "asin": "p", "asin": null}'
    row = parse_single_line(spark, line)
    assert (row.reason, row.user_id, row.asin, json.loads(row.images)) == (
        None,
        "u",
        None,
        [{"a": 2}],
    )
    profile = {
        key: tuple(counts)
        for key, _, *counts in profile_json_keys(
            create_lines_df(spark, [line, "{}", "[]"])
        ).collect()
    }
    assert (profile["user_id"], profile["asin"], profile["title"]) == (
        (1, 0, 1),
        (0, 1, 1),
        (0, 0, 2),
    )


def test_line_is_parsed_once_even_when_filtered(spark):
    plan = get_executed_plan(
        parse_valid_lines(materialize(create_lines_df(spark, ['{"user_id": "u"}'])))
    )
    precision_fallback_count = plan.count("= DOUBLE) THEN from_json")
    assert (
        plan.count("from_json") - precision_fallback_count,
        precision_fallback_count,
    ) == (1, len(WHOLE_KEYS))


def test_images_are_unnested_only_from_valid_json_arrays(spark):
    json_strings = [
        '[{"attachment_type": "A", "attachment_type": "B"}, "{}"]',
        "[ ]",
        "[1] x",
        "[1",
        "{}",
        "null",
        "",
    ]
    images_df = unnest_images(
        create_df(spark, list(enumerate(json_strings)), "id int, images string")
    )
    assert to_sorted_tuples(images_df) == [
        (0, 1, None, None, "B"),
        (0, 2, None, None, None),
    ]
