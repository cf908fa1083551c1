"""I-Match fingerprints: hashes of a text's distinct terms that are neither common nor rare.

Common terms say little about a document, and rare ones are often typos or ids, so a signature over the
rest is insensitive to word order and many small edits (Chowdhury et al., "Collection statistics for
fast duplicate document detection", 2002). Changing one lexicon term still changes the signature, so
additional signatures each use only a random subset of the lexicon (Kołcz, Chowdhury and Alspector,
"Improved robustness of signature-based near-replica detection via lexicon randomization", 2004).

Each successive subset has a lower sampling rate. Texts of any length therefore have some signatures
over just a few terms, and the fraction of signatures two texts share decreases as they diverge.
If a subset contains too few of a text's terms, it is expanded for that text to reach the minimum.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from starmill.llm.arrays import (
    Batches,
    iter_chunks,
    list_array,
    map_chunks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from starmill.llm.frames import row_hash, low_disk_usage, unwrap_rows, wrap_rows
from starmill.llm.words import LOWERCASE_ALNUM_RULE, hash_words, split_words
from starmill.operators.joins import spread_join
from starmill.storage.scratch import ScratchScope, materialize

# Lexicons up to this size are broadcast to the tasks, at 8 bytes per term. Larger ones are joined.
MAX_BROADCAST_TERMS = 4_000_000

_FINGERPRINTS_SCHEMA = "array<string>"
_SEPARATOR = ":"
_MAX_SAMPLING_HASH = 2**32 - 1


@dataclass(frozen=True)
class SubsetOptions:
    """Sampling options for a fingerprint's ``count`` lexicons: the full lexicon and its random subsets.

    Each samples at ``thinning`` times the previous rate. A signature covers at least ``min_terms`` terms.
    """

    count: int = 24
    thinning: float = 0.8
    min_terms: int = 2
    seed: int = 0


def build_lexicon(
    documents: DataFrame,
    min_idf: float = 2.5,
    max_idf: float = 9.0,
    min_documents: int = 2,
    text: str = "text",
) -> DataFrame:
    """Return each ``term`` whose ``idf`` is in the inclusive range, with its document frequency (``documents``).

    Terms are runs of digits, letters and non-ASCII characters, with A to Z lowercased. IDF is
    ln(total rows / rows containing the term), including rows with null, empty or duplicate text.
    A term must also appear in at least ``min_documents`` rows. Counts are pre-aggregated before
    the shuffle, so frequent terms do not become hot keys.
    """
    partial_counts_df = documents.select(F.col(text).alias("text")).mapInArrow(
        _count_terms, "term binary, documents bigint"
    )
    doc_freq_df = partial_counts_df.groupBy(
        F.col("term").cast("string").alias("term")
    ).agg(F.sum("documents").alias("documents"))
    idf_df = doc_freq_df.withColumn(
        "idf", F.log(documents.count() / F.col("documents"))
    )
    with low_disk_usage(documents.sparkSession):
        return materialize(
            idf_df.filter(
                F.col("idf").between(min_idf, max_idf)
                & (F.col("documents") >= min_documents)
            )
        )


def with_fingerprints(
    documents: DataFrame,
    lexicon: DataFrame,
    texts: Mapping[str, str] | None = None,
    subsets: SubsetOptions = SubsetOptions(),
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add or replace fingerprint columns, each holding one signature per subset, separated by colons.

    ``texts`` maps output columns to input text columns; by default ``fingerprint`` is computed from ``text``.
    A signature is a 16-digit hex digest of the text's distinct terms in the subset, sorted by hash.
    A text with too few terms in the full lexicon falls back to all its terms. Null texts and texts
    without terms share one fingerprint. Identical texts have identical fingerprints, but fingerprints are
    comparable only under the same lexicon and ``subsets``. Texts are never truncated, other columns
    are preserved regardless of name, and empty input yields no rows.
    """
    texts = texts or {"fingerprint": "text"}
    terms_df = lexicon.select(F.xxhash64("term").alias("term"))
    texts_col = F.array(*(F.col("row")[name] for name in texts.values())).alias("texts")
    if terms_df.count() <= broadcast_terms:
        hashes = np.unique(terms_df.toArrow()["term"].to_numpy().view(np.uint64))
        wrapped_df = wrap_rows(documents)
        fingerprints = map_chunks(
            texts_col,
            lambda: partial(_fingerprint_text_lists, subsets, hashes),
            _FINGERPRINTS_SCHEMA,
        )
    else:
        wrapped_df = _join_lexicon_terms(
            wrap_rows(documents, spread=row_hash()),
            F.array_join(texts_col, " "),
            terms_df,
        )
        fingerprints = map_chunks(
            F.struct(texts_col, "known"),
            lambda: partial(_fingerprint_joined_rows, subsets),
            _FINGERPRINTS_SCHEMA,
        )
    return unwrap_rows(
        wrapped_df.withColumn("signed", fingerprints),
        {name: F.col("signed")[index] for index, name in enumerate(texts)},
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of subsets, from 0 to 1, in which two fingerprints have the same signature."""
    left_signatures = F.split(left, _SEPARATOR)
    right_signatures = F.split(right, _SEPARATOR)
    return F.array_size(
        F.array_intersect(left_signatures, right_signatures)
    ) / F.array_size(left_signatures)


def _join_lexicon_terms(
    wrapped_df: DataFrame, text: Column, terms_df: DataFrame
) -> DataFrame:
    """Add a ``known`` column with the hashes of the lexicon terms that occur in each row's text."""
    keyed_df = wrapped_df.withColumn("digest", F.unhex(F.sha2(text, 256)))
    term_lists_df = keyed_df.select(
        "digest",
        map_chunks(text, lambda: _term_hash_lists, "array<bigint>").alias("terms"),
    )
    with low_disk_usage(wrapped_df.sparkSession), ScratchScope(
        wrapped_df.sparkSession
    ) as scratch:
        text_terms_df = scratch.keep(term_lists_df.dropDuplicates(["digest"])).select(
            "digest", F.explode("terms").alias("term")
        )
        matched_df = spread_join(
            text_terms_df, terms_df, ["term"], ["digest"], "left_semi"
        )
        per_text_df = materialize(
            matched_df.groupBy("digest").agg(F.collect_list("term").alias("known"))
        )
    return spread_join(keyed_df, per_text_df, ["digest"], ["spread"], "left")


def _distinct_terms(
    term_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct term ids as a flat array with per-text offsets."""
    pairs = np.sort(offsets_to_segment_ids(offsets) << 32 | term_ids)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs & 0xFFFF_FFFF, np.searchsorted(pairs, np.arange(len(offsets)) << 32)


def _count_terms(batches: Batches) -> Batches:
    for rows in iter_chunks(batches):
        words = split_words(rows["text"], LOWERCASE_ALNUM_RULE)
        word_ids, vocabulary = words.numbered()
        terms, _ = _distinct_terms(word_ids, words.firsts)
        yield pa.record_batch(
            {"term": vocabulary.cast(pa.binary()), "documents": np.bincount(terms)}
        )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, each text's distinct terms as indices into them, and per-text offsets."""
    words = split_words(texts, LOWERCASE_ALNUM_RULE)
    word_ids, vocabulary = words.numbered()
    hashes, hash_indices = np.unique(hash_words(vocabulary), return_inverse=True)
    return hashes, *_distinct_terms(hash_indices[word_ids], words.firsts)


def _term_hash_lists(texts: pa.Array) -> pa.Array:
    hashes, terms, offsets = _hash_terms(texts)
    return list_array(hashes[terms].view(np.int64), offsets)


def _fingerprint_joined_rows(subsets: SubsetOptions, rows: pa.Array) -> pa.Array:
    lexicon = np.unique(rows.field("known").flatten().to_numpy().view(np.uint64))
    return _fingerprint_text_lists(subsets, lexicon, rows.field("texts"))


def _fingerprint_text_lists(
    subsets: SubsetOptions, lexicon: np.ndarray, lists: pa.Array
) -> pa.Array:
    return list_array(
        _fingerprint_texts(subsets, lexicon, lists.flatten()),
        sizes_to_offsets(lists.value_lengths().to_numpy()),
    )


def _fingerprint_texts(
    subsets: SubsetOptions, lexicon: np.ndarray, texts: pa.Array
) -> pa.Array:
    hashes, terms, offsets = _hash_terms(texts)
    in_lexicon = (
        np.searchsorted(lexicon, hashes, "right") > np.searchsorted(lexicon, hashes)
    )[terms]
    needs_fallback = np.diff(sizes_to_offsets(in_lexicon)[offsets]) < subsets.min_terms
    terms, offsets = _filter_terms(
        hashes[terms], offsets, in_lexicon | np.repeat(needs_fallback, np.diff(offsets))
    )
    signatures = []
    for subset in range(subsets.count):
        # Multiply-shift hashing, with an odd multiplier per subset, gives each term a 32-bit sampling hash.
        multiplier = xxh64_intdigest(f"{subsets.seed} {subset}".encode()) | 1
        sampling_hashes = ((terms * np.uint64(multiplier)) >> 32).astype(np.uint32)
        base_threshold = int(subsets.thinning**subset * _MAX_SAMPLING_HASH)
        thresholds = np.maximum(
            _nth_lowest(sampling_hashes, offsets, subsets.min_terms), base_threshold
        )
        signatures.append(
            _compute_signatures(
                *_filter_terms(terms, offsets, sampling_hashes <= thresholds),
                multiplier,
            )
        )
    return pa.array(map(_SEPARATOR.join, zip(*signatures, strict=True)), pa.string())


def _filter_terms(
    terms: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(mask)
    return terms[indices], np.searchsorted(indices, offsets)


def _nth_lowest(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """For each hash, return the ``n``-th lowest in its text, or the maximum possible if the text has fewer."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    sizes = np.diff(np.unique(offsets))
    lowest = np.zeros_like(hashes)
    for _ in range(n):
        lowest = np.repeat(np.minimum.reduceat(hashes, starts), sizes)
        hashes = np.where(hashes > lowest, hashes, _MAX_SAMPLING_HASH)
    return lowest


def _compute_signatures(terms: np.ndarray, offsets: np.ndarray, seed: int) -> list[str]:
    data = terms.astype("<u8").tobytes()
    return [
        xxh64_hexdigest(data[start:end], seed)
        for start, end in pairwise((8 * offsets).tolist())
    ]
