"""Tests for suffix arrays and benchmark matching against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.decontamination import (
    count_covered_words,
    drop_contaminated,
    get_longest_matches,
    with_benchmark_matches,
)
from starmill.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    conflicting_columns_preserved,
    generate_text,
    terms,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def find_reference_matches(text, items, min_words):
    """Return ``(start, end, item_id)`` for each match not contained in another match of the same item."""
    words, matches = terms(text), set()
    for item_id, item_words in (
        (str(item_id), terms(item_text)) for item_id, item_text in items
    ):
        for start, item_start in (
            (start, item_start)
            for start in range(len(words))
            for item_start in range(len(item_words))
        ):
            is_equal = [
                word == item_word
                for word, item_word in zip(
                    words[start:], item_words[item_start:], strict=False
                )
            ]
            if (length := [*is_equal, False].index(False)) >= min(
                min_words, len(item_words)
            ):
                matches.add((start, start + length, item_id))
    return {
        a
        for a in matches
        if not any(
            a != b and a[2] == b[2] and b[0] <= a[0] and a[1] <= b[1] for b in matches
        )
    }


@given(st.lists(st.integers(0, 2), max_size=80))
@settings(deadline=None, database=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_matches_brute_force_on_repetitive_texts(spark, sizes):
    rng = random.Random(3)
    texts = (
        [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(60)]
        + EDGE_CASE_TEXTS
        + ["a " * 30]
    )
    item_texts = (
        [" ".join(rng.choices("aAb", k=size)) for size in (3, 5, 6, 7, 20, 30)]
        + EDGE_CASE_TEXTS
        + ["a " * 9]
    )
    items = list(enumerate(item_texts)) + [(0, item_texts[0]), (1, "b, b; b")]
    matches_df = with_benchmark_matches(
        create_texts_df(spark, texts),
        create_df(spark, items, ITEMS_SCHEMA),
        min_words=6,
        **sizes,
    )
    for row in matches_df.withColumn("n_hit", count_covered_words("matches")).collect():
        expected = find_reference_matches(row.text, items, 6)
        actual = {
            (match.start, match.start + match.length, match.item_id)
            for match in row.matches
        }
        assert actual == expected and row.n_words == len(terms(row.text))
        assert row.n_hit == len(
            {position for start, end, _ in expected for position in range(start, end)}
        )


def test_matches_report_full_length_and_document_and_item_offsets(spark):
    item_words = [f"w{i}" for i in range(40)]
    excerpt = item_words[5:30]
    texts = [
        "x " + " ".join(excerpt),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        "y z " + "-".join(excerpt).upper(),
    ]
    matches_df = with_benchmark_matches(
        create_texts_df(spark, texts),
        create_df(spark, [(7, " ".join(item_words))], ITEMS_SCHEMA),
    )
    actual = [
        list(map(tuple, row.matches)) for row in matches_df.orderBy("doc_id").collect()
    ]
    assert actual == [[(1, 25, "7", 5)], [], [], [(2, 25, "7", 5)]]
    assert to_sorted_tuples(get_longest_matches(matches_df)) == [("7", 2, 25, 0, 1, 5)]
    assert "Exchange" not in get_executed_plan(matches_df)


def test_drops_only_contaminated_rows(spark):
    item_text = generate_text(1, 10)
    long_text = generate_text(2, 900_000)
    rows = [
        (1, f"{long_text} {item_text}"),
        (2, long_text),
        (None, item_text),
        (None, None),
        (3, ""),
        (4, "clean"),
        (4, "clean"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "matches", "n_words"
    )
    clean_df = drop_contaminated(
        documents_df,
        with_conflicting_columns(
            create_df(spark, [(None, item_text), (1, None)], ITEMS_SCHEMA)
        ),
    )
    assert clean_df.columns == documents_df.columns and conflicting_columns_preserved(
        clean_df.collect()
    )
    assert to_sorted_tuples(clean_df.select("doc_id", "matches")) == [
        (doc_id, "mine") for doc_id in (None, 2, 3, 4, 4)
    ]
    assert drop_contaminated(
        documents_df, create_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(rows)
