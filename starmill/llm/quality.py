"""Text quality scoring with an additive model of lookup tables.

Spark samples the labelled rows and extracts their text features. The model is fitted to that bounded
sample and is only a few kilobytes; scoring ships it to the tasks and needs no shuffle. A score
depends only on the text, and ``describe_model`` shows each feature's contribution.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from starmill.llm.arrays import list_array, map_chunks
from starmill.llm.frames import hash_to_unit_interval
from starmill.llm.text_features import FEATURES, extract_features

# Caps the training sample, because its ids are broadcast and its features are collected to the driver.
MAX_TRAINING_ROWS = 100_000
_OVERSAMPLE_MARGIN = 100

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> AdditiveModel:
    """Fit a model of ``label`` on the full texts of up to ``training_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 (including null) and labels with no matching document are ignored. Labels are
    deduplicated, and a document with both labels counts once for each. With no valid labels, every score is 0.5.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    valid_labels = labels.select(
        F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label")
    )
    valid_labels = (
        valid_labels.filter(F.col("label").isin(0, 1))
        .distinct()
        .join(texts, "doc_id", "left_semi")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    # Without this prefilter, every partition would send its own top N rows to the single task that applies the limit.
    prefilter = hash_to_unit_interval(sort_keys[0]) < (
        2 * training_rows + _OVERSAMPLE_MARGIN
    ) / max(valid_labels.count(), 1)
    labelled = texts.join(
        F.broadcast(
            valid_labels.filter(prefilter).orderBy(*sort_keys).limit(training_rows)
        ),
        "doc_id",
    )
    features = map_chunks(
        "text", lambda: _extract_feature_arrays, "array<double>"
    ).alias("measures")
    # Duplicate document ids can fan out the join, so apply the limit again.
    sample = (
        labelled.select("doc_id", "label", features)
        .orderBy(*sort_keys, "measures")
        .limit(training_rows)
        .toArrow()
    )
    feature_matrix = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), boosting)


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that the text has label 1. Long texts are not truncated.

    A null text is scored as an empty one, whose features are all zero. Identical texts get identical
    scores, regardless of the table's other rows and columns.
    """
    return map_chunks(text, lambda: partial(_score_texts, model), "double")


def drop_low_quality(
    documents: DataFrame,
    model: AdditiveModel,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the documents scoring at least ``threshold``, unchanged. Duplicate rows are all kept or all dropped."""
    return documents.filter(quality_score(text, model) >= threshold)


def describe_model(spark: SparkSession, model: AdditiveModel) -> DataFrame:
    """Return one row per lookup table cell, with its ``features``, bin ``upper_bounds`` and ``log_odds``."""
    cells = [
        (
            [FEATURES[feature] for feature in term.features],
            [
                float(np.append(edges, np.inf)[index])
                for edges, index in zip(term.edges, cell, strict=True)
            ],
            float(log_odds),
        )
        for term in model.terms
        for cell, log_odds in np.ndenumerate(term.table)
    ]
    schema = "features array<string>, upper_bounds array<double>, log_odds double"
    return spark.createDataFrame([([], [], model.intercept), *cells], schema)


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return list_array(
        extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def _score_texts(model: AdditiveModel, texts: pa.Array) -> pa.Array:
    return pa.array(model.probabilities(extract_features(texts)))
