"""Benchmark contamination detection in a training corpus using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and looks
up every suffix of every benchmark item by binary search. This finds all exact matches with their
full length and position, comparing words rather than hashes. The corpus is not shuffled.

Only the benchmark is sent to the tasks. A benchmark larger than ``block_bytes`` is hash-partitioned
into blocks of roughly that size, and the corpus is scanned once per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    CHUNK_BYTES,
    expand_ranges,
    list_array,
    map_chunks,
    offsets_to_segment_ids,
    struct_array,
)
from starmill.llm.frames import unwrap_rows, wrap_rows
from starmill.llm.suffix_array import SearchStep, search_suffixes, build_suffix_array
from starmill.llm.words import LOWERCASE_ALNUM_RULE, split_words
from starmill.storage.scratch import ScratchScope, materialize

MIN_WORDS = 10
BLOCK_BYTES = 16 * 1024**2

_MATCHES_SCHEMA = (
    "array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
)


@dataclass(frozen=True)
class _EncodedTexts:
    """Concatenated word ids of several texts, each terminated by -1. Text ``j`` starts at ``firsts[j]``."""

    numbers: np.ndarray
    vocabulary: pa.Array
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts) - 1


def with_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    text: str = "text",
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match documents against ``benchmark`` (``item_id``, ``text``), adding or replacing ``n_words`` and ``matches``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A match is a run
    of at least ``min_words`` words from one item, or an entire shorter item, not contained in a longer
    match of that item. Each match has a ``start`` and ``length`` measured in document words, a string
    ``item_id`` and an ``item_start``. Offsets are zero-based and matches are sorted.

    Null and empty texts on either side have no words and never match. Items are deduplicated, duplicate
    documents are processed independently, and an item without an id matches with a null ``item_id``.
    A document larger than ``shard_bytes`` gets its own shard. Other columns are preserved regardless
    of name. An empty corpus yields no rows, and an empty benchmark yields no matches.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    result_df = wrap_rows(documents, matches=F.array().cast(_MATCHES_SCHEMA))
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        searcher_factory = partial(_build_searcher, items, min_words)
        block_result = map_chunks(
            F.col("row")[text],
            searcher_factory,
            f"struct<n_words: bigint, matches: {_MATCHES_SCHEMA}>",
            shard_bytes,
        )
        result_df = (materialize(result_df) if block_index else result_df).withColumn(
            "found", block_result
        )
        result_df = result_df.select(
            "row",
            "found.n_words",
            F.concat("matches", "found.matches").alias("matches"),
        )
    return unwrap_rows(
        result_df, {"n_words": F.col("n_words"), "matches": F.sort_array("matches")}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop documents for which ``with_benchmark_matches`` finds a match, leaving the rest unchanged."""
    annotated_df = with_benchmark_matches(
        wrap_rows(documents, text=F.col(text)), benchmark, min_words
    )
    return unwrap_rows(annotated_df.filter(F.size("matches") == 0), {})


def get_longest_matches(annotated_df: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Return ``n_matches`` and the longest match for each item found by ``with_benchmark_matches``.

    Ties are broken by lowest document id, then by earliest start.
    """
    matches_df = annotated_df.select(F.col(doc_id).alias("doc_id"), F.inline("matches"))
    longest_match = F.min(
        F.struct(
            (-F.col("length")).alias("order"), "length", "doc_id", "start", "item_start"
        )
    ).alias("best")
    per_item_df = matches_df.groupBy("item_id").agg(
        F.count("*").alias("n_matches"), longest_match
    )
    return per_item_df.select("item_id", "n_matches", "best.*").drop("order")


def count_covered_words(matches: Column | str) -> Column:
    """Count the document's words covered by at least one match. ``matches`` must be sorted."""

    def add_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - F.greatest(acc["end"], match["start"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), add_match
    )["words"]


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks, collecting each to the driver lazily."""
    with ScratchScope(benchmark.sparkSession) as scratch:
        items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
        items, metrics = scratch.keep_measured(
            items, size=F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        )
        num_blocks = (metrics["size"] or 0) // block_bytes + 1
        for block_index in range(num_blocks):
            yield items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
            ).toArrow()


def _build_searcher(items: pa.Table, min_words: int) -> partial:
    texts = items["text"].combine_chunks()
    item_ids = items["item_id"].combine_chunks()
    return partial(_search_shard, _encode_texts(texts), item_ids, min_words)


def _encode_texts(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts, LOWERCASE_ALNUM_RULE)
    word_ids, vocabulary = words.numbered()
    return _EncodedTexts(
        np.insert(word_ids, words.firsts[1:], -1),
        vocabulary,
        words.firsts + np.arange(len(texts) + 1),
    )


def _search_shard(
    items: _EncodedTexts, item_ids: pa.Array, min_words: int, texts: pa.Array
) -> pa.Array:
    shard = _encode_texts(texts)
    # Terminate each document with a unique sentinel so comparisons never cross document boundaries.
    symbols = shard.numbers
    symbols[shard.firsts[1:] - 1] = len(shard.vocabulary) + np.arange(len(texts))
    word_id_map = (
        pc.index_in(items.vocabulary, shard.vocabulary).fill_null(-1).to_numpy()
    )
    query = np.append(word_id_map, -1)[items.numbers]
    item_indices = offsets_to_segment_ids(items.firsts)
    min_lengths = np.minimum(items.counts, min_words)

    suffixes = build_suffix_array(symbols)
    candidates = [np.empty((3, 0), np.int64)]
    for step in search_suffixes(symbols, suffixes, query):
        query_start, ranks = _matches_ending_at(step, item_indices, min_lengths)
        start = suffixes[ranks]
        # Skip matches that extend to the left; the preceding suffix yields a longer match.
        is_left_maximal = symbols[start - 1] != query[query_start - 1]
        candidates.append(
            np.stack(
                [
                    start[is_left_maximal],
                    np.full(is_left_maximal.sum(), step.length),
                    query_start[is_left_maximal],
                ]
            )
        )
    start, length, query_start = _drop_contained_matches(
        np.hstack(candidates), item_indices, len(symbols)
    )

    doc_indices = np.searchsorted(shard.firsts, start, "right") - 1
    matches = struct_array(
        start=start - shard.firsts[doc_indices],
        length=length,
        item_id=item_ids.take(item_indices[query_start]),
        item_start=query_start - items.firsts[item_indices[query_start]],
    )
    return struct_array(
        n_words=shard.counts,
        matches=list_array(matches, np.searchsorted(start, shard.firsts)),
    )


def _matches_ending_at(
    step: SearchStep, item_indices: np.ndarray, min_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return query offsets and suffix ranks of matches that end at this step and meet the minimum length.

    When an item repeats itself, several of its suffixes drop the same rank range; these are deduplicated.
    """
    dropped_ranges = [
        [step.starts, step.low, step.next_low],
        [step.starts, step.next_high, step.high],
    ]
    query_start, low, high = np.hstack(dropped_ranges)
    selected = np.flatnonzero(
        (low < high) & (min_lengths[item_indices[query_start]] <= step.length)
    )
    selected = selected[
        np.unique(
            [item_indices[query_start[selected]], low[selected], high[selected]],
            axis=1,
            return_index=True,
        )[1]
    ]
    range_indices, ranks = expand_ranges(low[selected], high[selected])
    return query_start[selected][range_indices], ranks


def _drop_contained_matches(
    matches: np.ndarray, item_indices: np.ndarray, shard_size: int
) -> np.ndarray:
    """Drop matches contained in another match of the same item, and sort the rest by shard offset."""
    start, length, query_start = matches
    order = np.lexsort((query_start, -length, start, item_indices[query_start]))
    running_max_end = np.maximum.accumulate(
        (item_indices[query_start] * shard_size + start + length)[order]
    )
    order = order[np.diff(running_max_end, prepend=-1) > 0]
    return matches[:, order[np.argsort(start[order])]]
