"""Tests for substring deduplication against a brute-force n-gram reference."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from starmill.llm import substring_dedup
from starmill.llm.substring_dedup import remove_repeated_passages
from starmill.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    conflicting_columns_preserved,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def deduplicate_brute_force(rows, min_words):
    """Yield the expected ``(doc_id, n_words, n_removed, text, longest_repeat)`` for each row.

    ``longest_repeat`` is the largest ``min_words * 2**k`` for which the row shares
    an n-gram of that length with another row, or 0 if there is none.
    """
    tokenized_docs = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    lengths = [min_words * 2**exponent for exponent in range(8)]
    docs_by_ngram = defaultdict(set)
    for row_index, (doc_id, words) in enumerate(tokenized_docs):
        for ngram in (
            ngram
            for length in lengths
            for ngram in get_ngrams(words, length)
            if doc_id is not None
        ):
            docs_by_ngram[ngram].add((doc_id, row_index))
    for doc_id, words in tokenized_docs:
        indexed_words = words if doc_id is not None else []
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(indexed_words, min_words))
            if min(docs_by_ngram[ngram])[0] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        shared_lengths = [
            length
            for length in lengths
            if any(
                len(docs_by_ngram[ngram]) > 1
                for ngram in get_ngrams(indexed_words, length)
            )
        ]
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(
            remaining_words
        ), max(shared_lengths, default=0)


@pytest.mark.parametrize(
    ("min_words", "first_length", "passes"), [(13, 4, 2), (5, 1, 1)]
)
def test_matches_brute_force_across_blocks_and_buckets(
    spark, as_if_large, min_words, first_length, passes
):
    rng = random.Random(min_words)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([12, 13, 14, 25, 26, 30])
    ] + ["la " * 15, "a b " * 8]
    texts = [
        " ".join([*rng.sample(passages, 1), *rng.choices("abc", k=rng.randrange(12))])
        for _ in range(60)
    ]
    rows = list(
        zip(rng.sample(range(-50, 50), 71), texts + EDGE_CASE_TEXTS, strict=True)
    )
    rows += [
        rows[0],
        (rows[1][0], passages[5]),
        (None, passages[5]),
        (2**62, passages[1]),
        (-(2**62), passages[2]),
    ]
    with patch.object(substring_dedup, "WINDOWS_PER_BUCKET", 100):
        documents_df = create_df(spark, rows, TEXTS_SCHEMA).repartition(3)
        result_rows = remove_repeated_passages(
            documents_df, min_words, first_length, passes, block_bytes=900
        ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(split_on_whitespace(r.text)),
            r.longest_repeat,
        )
        for r in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        deduplicate_brute_force(rows, min_words)
    )


def test_passage_shared_by_all_blocks_does_not_cause_bucket_skew(spark):
    doc_ids = random.Random(0).sample(range(1, 500), 300)
    rows = [
        (doc_id, f"own{doc_id} all blocks have this")
        for doc_id in [*doc_ids, min(doc_ids), max(doc_ids)]
    ]
    rows += [(0, "just two have these"), (500, "just two have these")]
    flag_duplicates = substring_dedup._compared

    def flag_with_bucket_limit(level, windows):
        if len(windows) > 150:
            raise MemoryError(f"a bucket holds {len(windows)} windows")
        return flag_duplicates(level, windows)

    with (
        temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
        ),
        patch.multiple(
            substring_dedup, WINDOWS_PER_BUCKET=20, _compared=flag_with_bucket_limit
        ),
    ):
        documents_df = create_df(spark, rows, TEXTS_SCHEMA).repartition(3)
        result_rows = remove_repeated_passages(
            documents_df, min_words=4, first_length=2, passes=1, block_bytes=1
        ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            " ".join(split_on_whitespace(r.text)),
            r.longest_repeat,
        )
        for r in result_rows
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        deduplicate_brute_force(rows, 4)
    )


def test_removes_only_repeated_passage_and_preserves_other_columns(spark):
    rows = [
        (1, "x a b c"),
        (2, "first\n a\tb  c last\n"),
        (3, "a b"),
        (4, "c d e c d e"),
        (5, None),
        (6, ""),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows, TEXTS_SCHEMA), "n_words"
    )
    result_rows = (
        remove_repeated_passages(documents_df, min_words=3).orderBy("doc_id").collect()
    )
    assert [row.text for row in result_rows] == [
        "x a b c",
        "first\n last\n",
        "a b",
        "c d e c d e",
        None,
        "",
    ]
    assert [row.n_words for row in result_rows] == [4, 5, 2, 6, 0, 0]
    assert [list(map(tuple, row.removed_spans)) for row in result_rows] == [
        [],
        [(1, 4)],
        [],
        [],
        [],
        [],
    ]
    assert conflicting_columns_preserved(result_rows)


def test_distinguishes_words_differing_in_any_byte_or_length(spark):
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(19)
        for suffix_len in range(19)
        for char in "ab\x00é"
    }
    texts = [" ".join(sorted(words)[offset::40]) for offset in range(40)]
    rows = list(enumerate([*texts, None, "", "\n".join(words)]))
    result_rows = (
        remove_repeated_passages(
            create_df(spark, rows, TEXTS_SCHEMA), min_words=1, passes=1
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result_rows] == [*texts, None, "", ""]


def test_removes_repeated_passage_at_end_of_long_text(spark):
    passage = generate_text(1, 20)
    filler = " ".join(map(str, range(900_000)))
    result_df = remove_repeated_passages(
        create_df(spark, [(1, passage), (2, f"{filler} {passage}")], TEXTS_SCHEMA)
    )
    assert to_sorted_tuples(result_df.select("doc_id", "n_words", "n_removed")) == [
        (1, 20, 0),
        (2, 900_020, 20),
    ]
