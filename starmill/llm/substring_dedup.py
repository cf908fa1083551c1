"""Substring deduplication: remove passages that occur in an earlier document, using prefix doubling.

A window can occur in two documents only if both its halves do, so only the shortest windows are
looked up exhaustively. Those found in multiple documents are paired into windows of twice the length,
identified by combining the halves' hashes, until no candidates remain (Karp, Miller and Rosenberg,
"Rapid identification of repeated patterns in strings, trees and arrays", 1972). The step that would
overshoot ``min_words`` overlaps its halves to match it exactly: 4, 8, 13, 26, 52, ...

The corpus is split into blocks of whole documents. Each level takes two shuffles: each block sends a
query for each distinct window to its hash bucket, and each bucket responds with the shared windows.
Queries are deduplicated per block and buckets stream their responses, so a hot window that occurs in
every block is never held in memory all at once. Windows are packed into one row per block and
bucket, and texts are read only at the first level. Each level is materialized in shared scratch
storage, after which the previous level is released.

Hashes are 64 bits. A window is removed incorrectly only on a hash collision.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    binary_array,
    iter_chunks,
    flatten_bytes,
    list_array,
    map_chunks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    struct_array,
)
from starmill.llm.frames import document_key, low_disk_usage, unwrap_rows, wrap_rows
from starmill.llm.words import (
    WHITESPACE_RULE,
    Words,
    hash_words,
    split_words,
    find_word_starts,
)
from starmill.storage.scratch import ScratchScope, materialize

# Target bucket size, used to choose the bucket count. A bucket's distinct windows are sorted in memory.
WINDOWS_PER_BUCKET = 500_000

# Estimate for sizing the first level's buckets before words are counted. A word plus its space is at least 2 bytes.
_BYTES_PER_WORD = 6

# A message is a packed array of one record kind. Only windows go to hash buckets; the rest is per-block state.
_MESSAGE_SCHEMA = "bucket bigint, block bigint, kind tinyint, body binary"
_WINDOWS, _ECHOES, _DOCUMENTS, _CUTS = range(4)

# ``name`` is the window's hash and ``at`` its word offset in the block. In a query, ``flag`` means the window
# occurs in several of the block's documents; in a response, that it occurs in a document with a smaller id.
_WINDOW_DTYPE = np.dtype([("name", "<u8"), ("at", "<u4"), ("flag", "?")])
_DOC_WINDOW_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("doc_id", "<i8")])
# A duplicate window within a block, which reuses the response for the ``first`` occurrence.
_LOCAL_DUPLICATE_DTYPE = np.dtype([("at", "<u4"), ("first", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("end", "<u4"), ("longest", "<u4")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])

# Entry n, from 0 to 8, is the mask that keeps the first n bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class _WindowLevel:
    """The window length and hash bucket count for one doubling level."""

    length: int
    min_words: int
    buckets: int

    @property
    def removes(self) -> bool:
        return self.length == self.min_words

    def doubled(self, num_candidates: int) -> _WindowLevel:
        length = (
            self.min_words
            if self.length < self.min_words < 2 * self.length
            else 2 * self.length
        )
        return replace(
            self, length=length, buckets=num_candidates // WINDOWS_PER_BUCKET + 1
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 13,
    first_length: int = 4,
    passes: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove from each document every ``min_words`` window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input. Each word is removed with its trailing whitespace; the remaining text is unchanged.
    These columns are added or replaced:

    - ``n_words`` and ``n_removed``: the input word count and the number of words removed;
    - ``removed_spans``: the removed spans, as word offsets ``start`` (zero-based) and ``end`` (exclusive);
    - ``longest_repeat``: the largest window length (``min_words``, twice that, and so on) shared with any
      other row, earlier or later, or 0. It distinguishes copies from documents that only share a phrase.

    Repeats within a document, or between rows with the same id, are not removed. A null text stays null
    and has no words. Rows with a null id are excluded from matching. Long texts are not truncated, other
    columns pass through regardless of name, and empty input gives an empty result.

    The first level, with windows of ``first_length`` words, is by far the largest. It is processed in
    ``passes`` sequential slices to reduce peak shuffle disk usage.
    """
    if min(min_words, first_length, passes) < 1:
        raise ValueError("min_words, first_length and passes must be at least 1")
    wrapped = wrap_rows(documents, key=document_key(doc_id, text))
    original_text = F.col("row")[text].alias("text")
    texts = wrapped.select("key.*", original_text).filter(F.col("doc_id").isNotNull())
    with low_disk_usage(documents.sparkSession):
        duplicate_spans = _find_duplicate_spans(
            texts, min_words, min(first_length, min_words), passes, block_bytes
        )
    with_spans = wrapped.join(duplicate_spans, "key", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
    )
    cleaned = map_chunks(
        F.struct(original_text, "spans"),
        lambda: _remove_spans,
        "struct<text: binary, n_words: bigint>",
    )
    output_columns = {
        text: F.col("left.text").cast("string"),
        "n_words": F.col("left.n_words"),
        "n_removed": F.aggregate(
            "spans",
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed_spans": F.col("spans"),
        "longest_repeat": F.coalesce("longest", F.lit(0)),
    }
    return unwrap_rows(with_spans.withColumn("left", cleaned), output_columns)


def _find_duplicate_spans(
    texts: DataFrame, min_words: int, first_length: int, passes: int, block_bytes: int
) -> DataFrame:
    """Return the ``key``, ``spans`` to remove and ``longest`` shared window length of each document with a match."""
    spark = texts.sparkSession
    estimated_windows = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    level = _WindowLevel(
        first_length, min_words, estimated_windows // passes // WINDOWS_PER_BUCKET + 1
    )
    # Sort so that each partition splits into the same blocks across passes and task retries.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_hash")
    queries = [
        sorted_texts.mapInArrow(
            partial(_emit_initial_queries, level, part, passes, block_bytes),
            _MESSAGE_SCHEMA,
        )
        for part in range(passes)
    ]
    candidate_bytes = F.sum(F.when(F.col("kind") == _WINDOWS, F.length("body")))
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                scratch = current_stack.enter_context(ScratchScope(spark))
                materialized = [
                    scratch.keep_measured(
                        _resolve_queries(part, level), size=candidate_bytes
                    )
                    for part in queries
                ]
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            responses = reduce(DataFrame.union, (part for part, _ in materialized))
            num_candidates = (
                sum(metrics["size"] or 0 for _, metrics in materialized)
                // _WINDOW_DTYPE.itemsize
            )
            if not num_candidates:
                schema = f"key struct<doc_id: bigint, text_hash: bigint>, spans {_SPANS_SCHEMA}, longest bigint"
                return materialize(
                    responses.groupBy("block")
                    .applyInArrow(_summarize_block, schema)
                    .distinct()
                )
            next_level = level.doubled(num_candidates)
            queries, level = [_extend_windows(responses, level, next_level)], next_level


def _resolve_queries(queries: DataFrame, level: _WindowLevel) -> DataFrame:
    def resolve_bucket(messages: Batches) -> Batches:
        yield from _resolve_bucket_queries(level, messages)

    return queries.groupBy("bucket").applyInArrow(resolve_bucket, _MESSAGE_SCHEMA)


def _extend_windows(
    responses: DataFrame, level: _WindowLevel, next_level: _WindowLevel
) -> DataFrame:
    return responses.groupBy("block").applyInArrow(
        lambda messages: _emit_extended_queries(level, next_level, messages),
        _MESSAGE_SCHEMA,
    )


def _emit_initial_queries(
    level: _WindowLevel, part: int, parts: int, block_bytes: int, batches: Batches
) -> Batches:
    """Split a partition into blocks and emit queries for the windows that hash to this pass."""
    for block, rows in enumerate(
        iter_chunks(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        words = split_words(rows["text"], WHITESPACE_RULE)
        documents = _pack_records(
            _DOCUMENT_DTYPE,
            doc_id=rows["doc_id"],
            text_hash=rows["text_hash"],
            end=words.firsts[1:],
        )
        word_hashes = _hash_spaced_words(words)
        num_windows = max(len(word_hashes) - level.length + 1, 0)
        window_hashes = reduce(
            _combine_hashes,
            (word_hashes[shift : shift + num_windows] for shift in range(level.length)),
        )
        positions = np.flatnonzero(window_hashes.astype(np.uint32) % parts == part)
        positions = positions[
            positions + level.length
            <= np.repeat(documents["end"], words.counts)[positions]
        ]
        yield from _build_queries(
            level, block, documents, positions, window_hashes[positions]
        )
        if part == 0:
            yield _build_state_message(block, _DOCUMENTS, documents)


def _emit_extended_queries(
    level: _WindowLevel, next_level: _WindowLevel, messages: pa.Table
) -> pa.Table:
    """Process one block's responses and emit queries for next-level windows whose halves are both shared."""
    block = messages["block"][0].as_py()
    documents = _unpack_records(messages, _DOCUMENTS, _DOCUMENT_DTYPE).copy()
    positions, hashes, is_duplicate = _collect_shared_windows(messages, documents)
    doc_indices = _document_indices(documents, positions)
    documents["longest"][doc_indices] = (
        level.length if level.length >= level.min_words else 0
    )
    spans = (
        _merge_windows_into_spans(
            positions[is_duplicate], doc_indices[is_duplicate], level.length
        )
        if level.removes
        else _unpack_records(messages, _CUTS, _SPAN_DTYPE)
    )
    right_positions = positions + next_level.length - level.length
    right_indices = np.minimum(
        np.searchsorted(positions, right_positions), len(positions) - 1
    )
    is_paired = (positions[right_indices] == right_positions) & (
        doc_indices[right_indices] == doc_indices
    )
    queries = _build_queries(
        next_level,
        block,
        documents,
        positions[is_paired],
        _combine_hashes(hashes[is_paired], hashes[right_indices[is_paired]]),
    )
    return pa.Table.from_batches(
        [
            *queries,
            _build_state_message(block, _DOCUMENTS, documents),
            _build_state_message(block, _CUTS, spans),
        ]
    )


def _build_queries(
    level: _WindowLevel,
    block: int,
    documents: np.ndarray,
    at: np.ndarray,
    hashes: np.ndarray,
) -> Batches:
    """Yield bucket queries for the first occurrence of each window in a block, then its local duplicates."""
    order = np.argsort(hashes)
    at, hashes = at[order], hashes[order]
    runs = run_offsets(hashes)
    hashes = hashes[runs[:-1]]
    first = np.minimum.reduceat(at, runs[:-1])
    last = np.maximum.reduceat(at, runs[:-1])
    doc_indices = _document_indices(documents, first)
    fields = {
        "name": hashes,
        "at": first,
        "flag": last >= documents["end"][doc_indices],
    }
    doc_fields = {"doc_id": documents["doc_id"][doc_indices]} if level.removes else {}
    windows = _pack_records(
        _DOC_WINDOW_DTYPE if level.removes else _WINDOW_DTYPE, **fields, **doc_fields
    )
    buckets = (hashes >> 32) * level.buckets >> 32
    offsets = run_offsets(buckets)
    yield _build_messages(buckets[offsets[:-1]], block, _WINDOWS, windows, offsets)
    first = np.repeat(first, np.diff(runs))
    yield _build_state_message(
        block,
        _ECHOES,
        _pack_records(
            _LOCAL_DUPLICATE_DTYPE, at=at[at != first], first=first[at != first]
        ),
    )


def _resolve_bucket_queries(level: _WindowLevel, batches: Batches) -> Batches:
    """Respond to each block with its windows in this bucket that occur in more than one document.

    Whenever the buffer outgrows the bucket's intended capacity, queries whose result is already
    final are answered and flushed.
    """
    pending, num_received = [], 0
    for messages in batches:
        if messages["kind"][0].as_py() != _WINDOWS:
            yield messages
            continue
        data, offsets = flatten_bytes(messages["body"])
        windows = np.frombuffer(
            data, _DOC_WINDOW_DTYPE if level.removes else _WINDOW_DTYPE
        )
        pending.append(
            (
                windows,
                np.repeat(
                    messages["block"].to_numpy(), np.diff(offsets) // windows.itemsize
                ),
            )
        )
        num_received += len(windows)
        if num_received > 2 * WINDOWS_PER_BUCKET:
            windows, block_ids = map(np.concatenate, zip(*pending, strict=True))
            windows["flag"], is_duplicate = _compared(level, windows)
            yield _build_responses(
                level, windows, block_ids, is_duplicate, due=is_duplicate
            )
            pending = [(windows[~is_duplicate], block_ids[~is_duplicate])]
            num_received = 0
    if pending:
        windows, block_ids = (
            map(np.concatenate, zip(*pending, strict=True))
            if len(pending) > 1
            else pending[0]
        )
        is_shared, is_duplicate = _compared(level, windows)
        yield _build_responses(level, windows, block_ids, is_duplicate, due=is_shared)


def _compared(
    level: _WindowLevel, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows that are shared and of those that duplicate an earlier window's hash.

    Windows are ordered by ``doc_id`` at the removal level, and arbitrarily otherwise. Once a window
    is flagged as a duplicate, later queries cannot change its result.
    """
    order = np.argsort(windows["name"])
    runs = run_offsets(windows["name"][order])
    sizes = np.diff(runs)
    repeated = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    sort_keys = windows["doc_id"][repeated] if level.removes else repeated
    is_shared = windows["flag"].copy()
    is_duplicate = np.zeros(len(windows), bool)
    is_shared[repeated] = True
    is_duplicate[repeated] = sort_keys > np.repeat(
        np.minimum.reduceat(sort_keys, sizes_to_offsets(sizes)[:-1]), sizes
    )
    return is_shared, is_duplicate


def _build_responses(
    level: _WindowLevel,
    windows: np.ndarray,
    block_ids: np.ndarray,
    is_duplicate: np.ndarray,
    due: np.ndarray,
) -> pa.RecordBatch:
    """Build responses for the windows selected by the ``due`` mask, each addressed to the querying block."""
    responses = _pack_records(
        _WINDOW_DTYPE,
        name=windows["name"][due],
        at=windows["at"][due],
        flag=is_duplicate[due] & level.removes,
    )
    block_ids = block_ids[due]
    offsets = run_offsets(block_ids)
    return _build_messages(0, block_ids[offsets[:-1]], _WINDOWS, responses, offsets)


def _collect_shared_windows(
    messages: pa.Table, documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's shared windows in order: positions, hashes, and whether each occurs under a smaller id."""
    responses = _unpack_records(messages, _WINDOWS, _WINDOW_DTYPE)
    local_duplicates = _unpack_records(messages, _ECHOES, _LOCAL_DUPLICATE_DTYPE)
    response_indices = np.full(documents["end"][-1], -1, np.int32)
    response_indices[responses["at"]] = np.arange(len(responses))
    response_indices[local_duplicates["at"]] = response_indices[
        local_duplicates["first"]
    ]
    positions = np.flatnonzero(response_indices >= 0)
    hashes, first_positions, flags = (
        responses[field][response_indices[positions]] for field in _WINDOW_DTYPE.names
    )
    doc_ids, first_doc_ids = (
        documents["doc_id"][_document_indices(documents, offsets)]
        for offsets in (positions, first_positions)
    )
    return positions, hashes, flags | (doc_ids > first_doc_ids)


def _merge_windows_into_spans(
    at: np.ndarray, doc_indices: np.ndarray, length: int
) -> np.ndarray:
    """Merge each document's overlapping or adjacent windows into word spans. ``at`` must be sorted ascending."""
    starts_new_span = (np.diff(at, prepend=0) > length) | (
        np.diff(doc_indices, prepend=0) > 0
    )
    runs = run_offsets(np.cumsum(starts_new_span))
    return _pack_records(
        _SPAN_DTYPE, start=at[runs[:-1]], end=at[runs[1:] - 1] + length
    )


def _summarize_block(messages: pa.Table) -> pa.Table:
    documents = _unpack_records(messages, _DOCUMENTS, _DOCUMENT_DTYPE)
    block_spans = _unpack_records(messages, _CUTS, _SPAN_DTYPE)
    doc_indices = _document_indices(documents, block_spans["start"])
    doc_starts = np.concatenate([[0], documents["end"]])[doc_indices]
    spans = struct_array(
        start=block_spans["start"] - doc_starts, end=block_spans["end"] - doc_starts
    )
    columns = {
        "key": struct_array(
            doc_id=documents["doc_id"].copy(), text_hash=documents["text_hash"].copy()
        ),
        "spans": list_array(
            spans, np.searchsorted(doc_indices, np.arange(len(documents) + 1))
        ),
        "longest": documents["longest"].astype(np.int64),
    }
    return pa.table(columns).filter(documents["longest"] > 0)


def _remove_spans(rows: pa.Array) -> pa.Array:
    """Return each ``text`` with its word ``spans`` (sorted ascending) removed, and its original word count."""
    texts = rows.field("text")
    spans = rows.field("spans")
    data, offsets = flatten_bytes(texts)
    word_starts = find_word_starts(data, offsets, WHITESPACE_RULE)
    doc_starts = np.searchsorted(word_starts, offsets)
    span_offsets = sizes_to_offsets(spans.value_lengths().to_numpy())
    doc_indices = offsets_to_segment_ids(span_offsets)
    flat_spans = spans.flatten()
    byte_starts, byte_ends = (
        word_starts[doc_starts[doc_indices] + flat_spans.field(bound).to_numpy()]
        for bound in ("start", "end")
    )
    byte_ends = np.minimum(byte_ends, offsets[doc_indices + 1])
    retained_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, len(data)], strict=True)
    )
    cleaned = binary_array(
        retained_bytes,
        offsets - sizes_to_offsets(byte_ends - byte_starts)[span_offsets],
    ).cast(pa.binary())
    return struct_array(
        text=pc.if_else(texts.is_valid(), cleaned, None), n_words=np.diff(doc_starts)
    )


def _hash_spaced_words(words: Words) -> np.ndarray:
    """Hash each word. Words of up to 16 bytes, space included, are read as two integers to avoid a per-word call."""
    starts = words.bounds[:-1]
    sizes = np.diff(words.bounds)
    uint64_view = np.ndarray(
        len(words.spaced) + 8, "<u8", words.spaced + bytes(16), strides=(1,)
    )
    head, tail = (
        uint64_view[starts + offset]
        & _BYTE_PREFIX_MASKS.take(sizes - offset, mode="clip")
        for offset in (0, 8)
    )
    hashes = _combine_hashes(_combine_hashes(head, np.uint64(0)), tail)
    long_indices = np.flatnonzero(sizes > 16)
    hashes[long_indices] = hash_words(
        binary_array(words.spaced, words.bounds).take(long_indices)
    )
    return hashes


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multipliers come from the SplitMix64 generator.
    combined = left * np.uint64(0x9E3779B97F4A7C15)
    combined += right
    combined ^= combined >> 30
    combined *= np.uint64(0xBF58476D1CE4E5B9)
    combined ^= combined >> 27
    return combined


def _document_indices(documents: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Map each word offset in the block to the index of the document that contains it."""
    return offsets_to_segment_ids(np.concatenate([[0], documents["end"]]))[at]


def _pack_records(dtype: np.dtype, **fields: np.ndarray | pa.Array) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _unpack_records(messages: pa.Table, kind: int, dtype: np.dtype) -> np.ndarray:
    bodies = messages["body"].filter(pc.equal(messages["kind"], kind))
    return np.frombuffer(b"".join(bodies.to_numpy()), dtype)


def _build_messages(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    kind: int,
    records: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Build one message for each segment of ``records`` delimited by ``offsets``."""
    bodies = binary_array(records.tobytes(), offsets * records.itemsize).cast(
        pa.binary()
    )
    bucket, block = (
        np.full(len(bodies), address, np.int64) for address in (bucket, block)
    )
    kinds = np.full(len(bodies), kind, np.int8)
    return pa.record_batch(
        {"bucket": bucket, "block": block, "kind": kinds, "body": bodies}
    )


def _build_state_message(block: int, kind: int, records: np.ndarray) -> pa.RecordBatch:
    """Build a message that carries a block's state to the next level, using a negative bucket id unique to the block."""
    return _build_messages(
        -1 - block, block, kind, records, np.array([0, len(records)])
    )
