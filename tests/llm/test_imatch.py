"""Tests for I-Match lexicons and fingerprints."""

import math
import struct
from collections import Counter

import pytest
from xxhash import xxh64_hexdigest, xxh64_intdigest

from starmill.llm.imatch import (
    SubsetOptions,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    generate_text,
    terms,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, to_sorted_tuples

CORPUS = [
    f"the {generate_text(seed, 150, vocabulary=3000)} only{seed}" for seed in range(200)
] + EDGE_CASE_TEXTS * 2


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(create_texts_df(spark, CORPUS))


def compute_reference_fingerprint(text, lexicon_terms, subsets=SubsetOptions()):
    doc_terms = set(terms(text))
    hashes = [
        xxh64_intdigest(term.encode(), 42)
        for term in (
            doc_terms & lexicon_terms
            if len(doc_terms & lexicon_terms) >= 2
            else doc_terms
        )
    ]
    signatures = []
    for subset in range(subsets.count):
        factor = xxh64_intdigest(f"0 {subset}".encode()) | 1
        draws = sorted((value * factor % 2**64 / 2**64, value) for value in hashes)
        sampled_hashes = sorted(
            value
            for rank, (draw, value) in enumerate(draws)
            if draw < 0.8**subset or rank < 2
        )
        signatures.append(
            xxh64_hexdigest(
                struct.pack(f"<{len(sampled_hashes)}Q", *sampled_hashes), factor
            )
        )
    return ":".join(signatures)


def test_lexicon_contains_terms_within_inclusive_idf_range(spark):
    doc_freqs = Counter(term for text in CORPUS for term in set(terms(text)))
    idf_range = math.log(len(CORPUS) / 12), math.log(len(CORPUS) / 8)
    expected = [
        (term, count, math.log(len(CORPUS) / count))
        for term, count in doc_freqs.items()
        if 8 <= count <= 12
    ]
    assert_same_rows(
        build_lexicon(
            create_texts_df(spark, CORPUS), idf_range[0] - 1e-12, idf_range[1] + 1e-12
        ),
        expected,
    )


@pytest.mark.parametrize("broadcast_terms", [10**6, 0])
def test_fingerprints_match_reference_with_broadcast_or_joined_lexicon(
    spark, as_if_large, lexicon, broadcast_terms
):
    texts = [*CORPUS, *[CORPUS[0]] * 20, generate_text(1, 900_000)]
    lexicon_terms = {row.term for row in lexicon.collect()}
    documents_df = with_conflicting_columns(
        create_texts_df(spark, texts), "fingerprint", "known", "digest"
    )
    fingerprints_df = with_fingerprints(
        documents_df, lexicon, broadcast_terms=broadcast_terms
    )
    rows = sorted(fingerprints_df.drop("text").collect())
    assert [row.fingerprint for row in rows] == [
        compute_reference_fingerprint(text, lexicon_terms) for text in texts
    ]
    assert conflicting_columns_preserved(rows)


def test_similarity_ignores_order_and_non_lexicon_terms_and_decreases_with_edits(
    spark, lexicon
):
    words = CORPUS[0].split()
    edited_texts = [
        " ".join([*words[count:], generate_text("new", count, vocabulary=3000)])
        for count in (2, 15)
    ]
    texts = [
        CORPUS[0],
        " ".join(words[:0:-1]).upper() + " unheard",
        *edited_texts,
        CORPUS[1],
        None,
    ]
    fingerprints = to_sorted_tuples(
        with_fingerprints(create_texts_df(spark, texts), lexicon).select(
            "doc_id", "fingerprint"
        )
    )
    pairs_df = create_df(
        spark,
        [(*row, fingerprints[0][1]) for row in fingerprints],
        "doc_id bigint, one string, other string",
    )
    scores = to_sorted_tuples(
        pairs_df.select("doc_id", fingerprint_similarity("one", "other"))
    )
    identical, reordered, small_edit, large_edit, unrelated, empty = (
        score for _, score in scores
    )
    assert (
        1 == identical == reordered > small_edit > large_edit > unrelated == empty == 0
    )


def test_fingerprints_distinguish_texts_with_empty_lexicon(spark):
    fingerprints_df = with_fingerprints(
        create_texts_df(spark, ["a b", "B, a", "a c"]),
        build_lexicon(create_texts_df(spark, [])),
    )
    original, equivalent, different = (
        row[2] for row in to_sorted_tuples(fingerprints_df)
    )
    assert original == equivalent != different
