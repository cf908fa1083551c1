"""SimHash near-duplicate detection, using covering bit masks to avoid false negatives.

Each bit of a fingerprint gets a non-zero label of ``radius + 1`` bits, and each such label ``v``
defines a mask: the bits whose own label has odd overlap with ``v``. Any ``radius`` labels are all
orthogonal to some ``v``, so two fingerprints within the radius agree under at least one mask (Pagh,
"Locality-sensitive hashing without false negatives", 2016).

Fingerprints are deduplicated first, so exact duplicates add no search cost. Oversized buckets are
split recursively on the bits outside their mask until all fit the size limit. Within a bucket,
Hamming distances are checked exactly, and the task emits only a spanning set of edges.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmill.llm.arrays import (
    Batches,
    iter_chunks,
    expand_ranges,
    map_chunks,
    sizes_to_offsets,
)
from starmill.llm.frames import document_key, low_disk_usage, unwrap_rows, wrap_rows
from starmill.llm.words import WHITESPACE_RULE, HASH_SEED, split_words
from starmill.operators.components import connected_components
from starmill.operators.joins import spread_join
from starmill.storage.scratch import ScratchScope, materialize, used_up

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2

# Buckets with more fingerprints than this are split by additional masks, without losing any matches.
BUCKET_LIMIT = 512

# Batch sizes: the number of shingles hashed, and the bytes of bucket data compared, at a time.
_SHINGLE_BATCH_SIZE = 65_536
_BUCKET_BYTES = 32 * 1024


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's 64-bit SimHash fingerprint as a ``bigint``.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than a
    shingle counts as one shingle; a null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_chunks(
        text, lambda: partial(_compute_fingerprints, shingle_words), "bigint"
    )


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return masks that include ``fixed_bits``, such that any ``radius`` other bits are all excluded by some mask."""
    labels = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = list(
        zip(
            (1 << position for position in range(64) if not fixed_bits >> position & 1),
            cycle(labels),
        )
    )
    masks = (
        fixed_bits
        | sum(bit for bit, label in free_bits if (label & mask_label).bit_count() % 2)
        for mask_label in labels
    )
    return sorted({(mask + 2**63) % 2**64 - 2**63 for mask in masks})


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest
    id in the document's connected component. Null texts and texts without words share fingerprint 0.
    Rows with a null id are linked like any other; a component of only such rows has a null
    ``component_id``. Duplicate rows are preserved, long texts are not truncated, other columns are
    ignored, and empty input gives an empty result.
    """
    grouped = _assign_groups(documents, shingle_words, radius, doc_id, text)
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text; among rows with the same id and text, the choice is arbitrary.
    """
    grouped = _assign_groups(documents, shingle_words, radius, doc_id, text)
    canonical_keys = grouped.filter(F.col("key") == F.col("first")).select("key")
    wrapped = wrap_rows(documents, key=document_key(doc_id, text))
    deduplicated = wrapped.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return unwrap_rows(deduplicated.join(canonical_keys, "key", "left_semi"), {})


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each ``fingerprint`` that has a neighbour within ``radius``, with its component label as ``leader``."""
    if radius < 0 or bucket_limit < 2**radius:
        raise ValueError(
            "radius must not be negative, and bucket_limit must be at least 2 ** radius"
        )
    with ScratchScope(fingerprints.sparkSession) as scratch:
        distinct = scratch.keep(fingerprints.select("fingerprint").distinct())
        entries = _assign_buckets(distinct, F.lit(covering_masks(radius)))
        finalized_entries = []
        while True:
            sizes = entries.groupBy("mask", "bucket").count()
            oversized = sizes.filter(F.col("count") > bucket_limit).drop("count")
            oversized, metrics = scratch.keep_measured(
                oversized, masks=F.collect_set("mask")
            )
            if not metrics["masks"]:
                break
            join_oversized = partial(
                spread_join, entries, oversized, ["mask", "bucket"], ["fingerprint"]
            )
            finalized_entries.append(join_oversized("left_anti"))
            refined_masks = F.coalesce(
                *(
                    F.when(F.col("mask") == mask, F.lit(covering_masks(radius, mask)))
                    for mask in metrics["masks"]
                )
            )
            entries = scratch.keep(
                _assign_buckets(join_oversized("left_semi"), refined_masks).distinct()
            )
        buckets = reduce(
            DataFrame.union, map(_collect_bucket_members, [*finalized_entries, entries])
        )
        edges = buckets.mapInArrow(
            partial(_build_spanning_edges, radius), "fingerprint bigint, lowest bigint"
        )
        return connected_components(edges, "fingerprint", "lowest").toDF(
            "fingerprint", "leader"
        )


def _assign_groups(
    documents: DataFrame, shingle_words: int, radius: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's canonical row as ``first``."""
    with low_disk_usage(documents.sparkSession), ScratchScope(
        documents.sparkSession
    ) as scratch:
        columns = document_key(doc_id, text).alias("key"), simhash(
            text, shingle_words
        ).alias("fingerprint")
        fingerprints = materialize(documents.select(*columns))
        rank = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
        ranked = fingerprints.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
        with used_up(documents.sparkSession):
            clustered = ranked.join(
                cluster_fingerprints(fingerprints, radius), "fingerprint", "left"
            )
            clustered = scratch.keep(
                clustered.withColumn("leader", F.coalesce("leader", "fingerprint"))
            )
        canonical_keys = clustered.groupBy("leader").agg(
            F.min("rank")["key"].alias("first")
        )
        canonical_keys = materialize(
            spread_join(clustered, canonical_keys, ["leader"], ["fingerprint"]).select(
                "fingerprint", "first"
            )
        )
    return spread_join(fingerprints, canonical_keys, ["fingerprint"], ["key"])


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = fingerprints.select(
        "fingerprint", F.explode(masks.cast("array<bigint>")).alias("mask")
    )
    return masked.withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _collect_bucket_members(entries: DataFrame) -> DataFrame:
    buckets = entries.groupBy("mask", "bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.filter(F.size("members") > 1).select(
        F.sort_array("members").alias("members")
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITESPACE_RULE.lower())
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices, first_word = expand_ranges(
        words.firsts[:-1], words.firsts[:-1] + shingle_counts
    )
    starts = words.bounds[first_word]
    ends = (
        words.bounds[
            np.minimum(first_word + shingle_words, words.firsts[doc_indices + 1])
        ]
        - 1
    )
    hashes = np.empty(len(starts), np.uint64)
    word_bytes = words.spaced
    for offset in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes[batch] = np.fromiter(
            [xxh64_intdigest(word_bytes[start:end], HASH_SEED) for start, end in spans],
            np.uint64,
        )
    fingerprints = np.zeros(len(texts), np.int64)
    fingerprints[shingle_counts > 0] = _majority_bits(
        hashes, shingle_counts[shingle_counts > 0]
    )
    return pa.array(fingerprints)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of hashes. Bits 32 apart are counted in one addition."""
    starts = sizes_to_offsets(sizes)[:-1]
    half = (sizes // 2).astype(np.uint64)
    result = np.zeros(len(sizes), np.uint64)
    for bit in range(32):
        votes = np.add.reduceat((hashes >> bit) & 0x1_0000_0001, starts)
        result |= ((votes & 0xFFFF_FFFF) > half).astype(np.uint64) << bit
        result |= ((votes >> 32) > half).astype(np.uint64) << (bit + 32)
    return result.view(np.int64)


def _build_spanning_edges(radius: int, batches: Batches) -> Batches:
    """Link each fingerprint to the smallest one in its connected component within the bucket."""
    for buckets in iter_chunks((batch["members"] for batch in batches), _BUCKET_BYTES):
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        indices = np.arange(len(members))
        left, right = expand_ranges(indices + 1, np.repeat(np.cumsum(sizes), sizes))
        within_radius = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64)) <= radius
        )
        roots = _label_connected_components(
            len(members), left[within_radius], right[within_radius]
        )
        yield pa.record_batch(
            {
                "fingerprint": members[roots != indices],
                "lowest": members[roots[roots != indices]],
            }
        )


def _label_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
