"""Tests for bit-packed token files: lossless round trips, random access and parity with ``tokenizers``."""

import io
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmill.llm import jobs
from starmill.llm.bit_packing import (
    TokenReader,
    TokenWriter,
    bits_for,
    pack_ids,
    unpack_ids,
)
from starmill.llm.token_files import (
    read_token_files,
    read_token_manifest,
    write_token_files,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    EDGE_CASE_CHARS,
    generate_text,
    read_rows,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples


def stored(rows, tokenizer_filename):
    """Yield the expected doc ID, start offset, token count and token IDs for each ``(doc_id, text)`` row."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_filename))
    offset = 0
    for doc_id, text in to_sorted_tuples(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, offset, len(ids), ids
        offset += len(ids)


def test_bit_width_is_minimum_for_vocabulary_size():
    assert list(map(bits_for, [1, 2, 3, 32_768, 32_769, 49_408, 2**32])) == [
        1,
        1,
        2,
        15,
        16,
        16,
        32,
    ]
    with pytest.raises(ValueError, match="3 bits"):
        pack_ids(np.array([8]), 3)


@pytest.mark.parametrize("width", range(1, 33))
def test_ids_are_packed_contiguously_at_every_width(width):
    ids = np.append(
        np.random.default_rng(width).integers(2**width, size=130), 2**width - 1
    )
    packed = pack_ids(ids, width)
    expected_int = sum(
        int(token_id) << position * width for position, token_id in enumerate(ids)
    )
    assert packed == expected_int.to_bytes((len(ids) * width + 7) // 8, "little")
    assert (
        unpack_ids(packed, np.arange(len(ids)) * width, width).tolist() == ids.tolist()
    )


def test_reader_supports_random_access_by_token_range_and_document():
    ids = np.random.default_rng(0).integers(2**11, size=40)
    sink = io.BytesIO()
    writer = TokenWriter(sink, width=11, block_ids=7)
    writer.add(pa.array([None, 3]), ids[:9], np.array([4, 5]))
    writer.add(pa.array([8, 9]), ids[9:], np.array([30, 1]))
    assert writer.finish() == (4, 40)
    reader = TokenReader(pa.BufferReader(sink.getvalue()))
    assert all(
        reader.ids(start, end).tolist() == ids[start:end].tolist()
        for start in range(41)
        for end in range(start, 41)
    )
    assert (
        reader.doc_ids.to_pylist() == [None, 3, 8, 9]
        and reader.document(8).tolist() == ids[9:39].tolist()
    )
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError, match="not a complete file"):
        TokenReader(pa.BufferReader(sink.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "by_word"),
    [("word_bpe_49k", True), ("word_bpe_49k", False), ("byte_bpe_50k", True)],
)
def test_round_trip_matches_reference_tokenizer_on_edge_case_rows(
    spark, as_if_large, tmp_path, name, by_word
):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *("".join(rng.choices(EDGE_CASE_CHARS, k=30)) for _ in range(500)),
    ]
    rows = [
        *zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True),
        (None, "b"),
        (None, None),
    ]
    rows += [(2000, "z"), (2000, "a"), (2000, "a")]
    documents_df = with_conflicting_columns(create_df(spark, rows, TEXTS_SCHEMA), "ids")
    write_token_files(
        documents_df,
        str(tmp_path),
        get_tokenizer_path(f"{name}.json"),
        1,
        by_word,
        block_ids=1000,
    )
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == list(
        stored(rows, f"{name}.json")
    )
    files = read_token_manifest(spark, str(tmp_path)).collect()
    assert len(files) > 1 and all(
        file.n_bytes < 2.01 * file.n_tokens + 16 * file.n_documents + 99
        for file in files
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*row, zlib.crc32(np.array(ids, "<u4")))
        for *row, ids in stored(rows, "word_bpe_49k.json")
    ]
    assert to_sorted_tuples(jobs.pack_token_ids(spark, sample_dir)) == expected
