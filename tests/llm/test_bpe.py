"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference."""

from functools import partial
from hashlib import sha256
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmill.llm import jobs, pieces
from starmill.llm.bpe import (
    decode,
    encode,
    encode_and_decode,
    encode_pieces,
    load_vocabulary,
)
from starmill.llm.pieces import PieceEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_CHARS,
    generate_text,
    read_rows,
    to_string_array,
    create_texts_df,
    get_tokenizer_path,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=25
        ).map("".join),
        max_size=8,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    ids, offsets = PieceEncoder(partial(encode_pieces, vocabulary))(
        to_string_array(texts)
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("remembered_bytes", [500, 10**6])
def test_cache_eviction_does_not_change_token_ids(
    vocabulary, library, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", remembered_bytes)
    encoder = PieceEncoder(partial(encode_pieces, vocabulary))
    for text in (generate_text(seed, 40, vocabulary=60) for seed in [1, 2, 2, 3, 1]):
        assert encoder(to_string_array([text]))[0].tolist() == library.encode(text).ids


def test_round_trips_edge_case_duplicate_and_long_texts(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "a" * 100_001,
        " " * 50_000,
    ]
    encoded_df = create_texts_df(spark, texts).select(
        "text", encode("text", vocabulary), encode_and_decode("text", vocabulary)
    )
    for text, ids, round_trip in encoded_df.collect():
        assert ids == round_trip.ids == library.encode(
            text or ""
        ).ids and round_trip.decoded == (text or "")


def test_decode_handles_truncated_utf8_and_unknown_ids(spark, vocabulary, library):
    truncated_emoji_ids = library.encode("a🙂").ids[:-1]
    id_lists = [
        truncated_emoji_ids,
        [64, 50256, 65],
        [64, None, -1, 50257, 99999],
        [],
        None,
    ]
    decoded_df = spark.createDataFrame(
        enumerate(id_lists), "n int, ids array<int>"
    ).select("n", decode("ids", vocabulary))
    assert [text for _, text in to_sorted_tuples(decoded_df)] == [
        library.decode(truncated_emoji_ids),
        "a<|endoftext|>b",
        "a",
        "",
        "",
    ]


def test_load_vocabulary_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_job_matches_reference_on_sample_corpus(spark, sample_dir, library):
    expected = []
    for row in read_rows(sample_dir, "documents"):
        ids = library.encode(row["text"]).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert to_sorted_tuples(
        jobs.encode_and_decode_texts(spark, sample_dir)
    ) == to_sorted_tuples(expected)
