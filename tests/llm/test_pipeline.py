"""Tests that the corpus pipeline removes injected bad data and preserves clean documents."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 100 + doc_id) for doc_id in range(60)}
FOOTER = generate_text("footer", 8)
QUOTE = generate_text("quote", 15)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    spam_texts = {doc_id: "SALE!! $$$ " * doc_id for doc_id in range(100, 130)}
    texts = {
        doc_id: f"{text}\n{FOOTER}" if doc_id % 3 else text
        for doc_id, text in CLEAN_TEXTS.items()
    }
    texts |= {
        **spam_texts,
        200: CLEAN_TEXTS[1],
        201: f"{CLEAN_TEXTS[3]}\n{FOOTER}",
        202: f"{generate_text(202, 100)} {QUOTE}",
    }
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", "site", len(text)) for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id in CLEAN_TEXTS), 0)
            for doc_id in [*CLEAN_TEXTS, *spam_texts]
        ],
        benchmark=[(1, QUOTE)],
    )


def test_keeps_and_encodes_only_clean_documents(spark, planted_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    rows = corpus_pipeline.run(spark, planted_dir).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text, row.n_chars) for row in rows] == [
        (*item, len(item[1])) for item in CLEAN_TEXTS.items()
    ]
    assert all(
        row.lossless and row.ids == tokenizer.encode(row.text).ids for row in rows
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, as_if_large, planted_dir, stage
):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, CLEAN_TEXTS[0], generate_text(1, 300_000)]
        )
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, [*rows, *rows, (None,) * 5], DOCUMENTS_SCHEMA),
        "n_dropped",
        "matches",
        "both",
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[stage](
        spark, documents_df, planted_dir
    )
    assert result_df.dtypes[: len(documents_df.columns)] == documents_df.dtypes
    assert (
        len(result_df.columns) == len(documents_df.columns)
        or stage == corpus_pipeline.PIPELINE_STAGES[-1][0]
    )
    assert (result_rows := result_df.collect()) and conflicting_columns_preserved(
        result_rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
