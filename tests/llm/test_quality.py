"""Tests for the additive model and quality scoring, evaluated by held-out accuracy."""

import zlib

import numpy as np
import pytest

from starmill.llm import jobs
from starmill.llm.additive_model import BoostingParams, fit_additive_model
from starmill.llm.quality import (
    describe_model,
    drop_low_quality,
    fit_quality_model,
    quality_score,
)
from starmill.llm.text_features import FEATURES, extract_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    conflicting_columns_preserved,
    generate_text,
    read_rows,
    to_string_array,
    create_texts_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def train_and_evaluate(label_fn, boosting_params):
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    model = fit_additive_model(
        features[:4000], label_fn(features[:4000]).astype(float), boosting_params
    )
    return (
        model,
        (
            (model.probabilities(features[4000:]) > 0.5) == label_fn(features[4000:])
        ).mean(),
    )


def test_main_effects_learn_nonlinear_boundary():
    assert (
        train_and_evaluate(
            lambda features: abs(features[:, 2]) < 0.4, BoostingParams(pairs=0)
        )[1]
        > 0.97
    )


def test_learning_xor_requires_pairwise_interaction():
    def xor_labels(features):
        return (features[:, 1] > 0) != (features[:, 3] > 0)

    model, accuracy = train_and_evaluate(xor_labels, BoostingParams(pairs=1))
    assert model.terms[-1].features == (1, 3) and accuracy > 0.9
    assert train_and_evaluate(xor_labels, BoostingParams(pairs=0))[1] < 0.6


def test_features_match_expected_values_regardless_of_batching():
    texts = ["Go go go 42!\né |", *EDGE_CASE_TEXTS]
    byte_fractions = np.array([5, 1, 2, 0, 1, 1, 1, 1]) / 17
    expected = [*byte_fractions, 6, 2, 1, 0, 2 / 6, 4 / 6, 3 / 6, 2 / 6, 5 / 6]
    batch_features = extract_features(to_string_array(texts))
    assert batch_features[0] == pytest.approx(expected) and not batch_features[1].any()
    assert (
        batch_features
        == np.vstack([extract_features(to_string_array([text])) for text in texts])
    ).all()


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in jobs.score_quality(spark, sample_dir).collect()
    }
    assert all(
        (row.held_out, row.predicted) == (is_held_out(row.doc_id), row.score >= 0.3)
        for row in scored_by_id.values()
    )
    held_out = [
        row for row in read_rows(sample_dir, "labels") if is_held_out(row["doc_id"])
    ]
    for label, min_recall in ((1, 0.97), (0, 0.8)):
        is_correct = [
            scored_by_id[row["doc_id"]].predicted == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path
):
    original_labels = read_rows(sample_dir, "labels")
    labels = [
        {**row, "quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in original_labels
    ]
    documents = [
        {**row, "lang": None, "source": "other"}
        for row in read_rows(sample_dir, "documents")
    ]
    modified_dir = write_corpus(tmp_path, documents=documents[::-1], labels=labels)
    assert to_sorted_tuples(
        jobs.score_quality(spark, modified_dir)
    ) == to_sorted_tuples(jobs.score_quality(spark, sample_dir))


def test_fit_score_and_filter_handle_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 80) if doc_id % 2 else "BUY!! " * (doc_id + 5))
        for doc_id in range(80)
    ]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        rows[1],
        (None, generate_text(1, 900_000)),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, rows + edge_case_rows, TEXTS_SCHEMA),
        "label",
        "measures",
        "quality",
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(80)]
    labels += [(1, 1), (3, 0), (None, 1), (100, None), (101, 7), (999, 0)]
    model = fit_quality_model(documents_df, create_df(spark, labels, LABELS_SCHEMA))
    scores = dict(documents_df.select("doc_id", quality_score("text", model)).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[100] == scores[101]
    )
    filtered_rows = (
        drop_low_quality(documents_df, model).filter("doc_id < 80").collect()
    )
    assert sorted(row.doc_id for row in filtered_rows) == [
        1,
        *range(1, 80, 2),
    ] and conflicting_columns_preserved(filtered_rows)
    assert {
        name for row in describe_model(spark, model).collect() for name in row.features
    } == set(FEATURES)


def test_training_sample_is_capped_and_score_is_half_without_labels(spark):
    documents_df = create_texts_df(spark, ["a"] * 50)
    labels_df = create_df(spark, [(doc_id, 1) for doc_id in range(500)], LABELS_SCHEMA)
    assert fit_quality_model(
        documents_df, labels_df, training_rows=9
    ).intercept == pytest.approx(np.log(10))
    model_without_labels = fit_quality_model(documents_df, labels_df.limit(0))
    assert to_sorted_tuples(
        documents_df.select(quality_score("text", model_without_labels)).distinct()
    ) == [(0.5,)]
