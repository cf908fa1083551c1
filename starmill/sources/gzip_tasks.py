"""Byte-level gzip file operations that run inside Spark tasks via ``mapInArrow``.

Spark's text source provides no line numbers, fails the whole job on one corrupt archive and cannot
take its paths from a DataFrame; Spark's ``md5`` needs the whole file as a single value. These functions
stream instead, so memory usage does not grow with file size. Parsing stays in the JVM.
"""

from __future__ import annotations

import gzip
import hashlib
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from starmill.storage.task_files import AtomicFileWriter, is_file, open_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 4 * 1024**2
PART_FIELDS = ["first_line", "path", "size", "offset"]
DIGEST_SCHEMA = "file_hash string, byte_count bigint, line_count bigint"
EMPTY_ARCHIVE = gzip.compress(b"", mtime=0)
CORRUPT_ARCHIVE_ERRORS = (gzip.BadGzipFile, EOFError, zlib.error)


def write_parts(batches: Batches, folder: str) -> Batches:
    """Write sorted lines to one gzip file per ``download_id`` and ``first_line``, and yield its metadata."""
    for (download_id, first_line), chunks in _group_content_by_key(
        batches, ["download_id", "first_line"]
    ):
        path = f"{folder}/{download_id}-{first_line}.jsonl.gz"
        with AtomicFileWriter(path) as sink:
            with gzip.GzipFile(
                "", "wb", compresslevel=1, fileobj=sink, mtime=0
            ) as gzip_file:
                gzip_file.writelines(chunks)
            size = sink.tell()
        yield _to_record_batch(
            download_id=download_id, first_line=first_line, path=path, size=size
        )


def read_parts(batches: Batches) -> Batches:
    """Expand each part into one row per line, replacing ``PART_FIELDS`` with ``line_no`` and ``line``.

    If an archive is truncated or corrupt, a null line follows the last readable one.
    """
    for batch in batches:
        passthrough_batch = batch.drop_columns(PART_FIELDS)
        for index, part in enumerate(batch.select(PART_FIELDS).to_pylist()):
            line_no = part["first_line"]
            for lines in _read_line_batches(part):
                output_batch = passthrough_batch.take(np.full(len(lines), index))
                output_batch = output_batch.append_column(
                    "line_no", pa.array(line_no + np.arange(len(lines)))
                )
                yield output_batch.append_column("line", pa.array(lines, pa.binary()))
                line_no += len(lines)


def digest_lines(batches: Batches) -> Batches:
    """Compute the ``DIGEST_SCHEMA`` columns for each download from its sorted lines."""
    for (download_id,), chunks in _group_content_by_key(batches, ["download_id"]):
        yield _to_record_batch(download_id=download_id, **_compute_digest(chunks))


def digest_files(batches: Batches) -> Batches:
    """Add ``DIGEST_SCHEMA`` columns for each row's decompressed ``parts``, using the compressed bytes if corrupt."""
    for batch in filter(len, batches):
        digests = []
        for parts in batch["parts"].to_pylist():
            try:
                digests.append(
                    _compute_digest(
                        chunk
                        for part in parts
                        for chunk in _read_decompressed_chunks(part)
                    )
                )
            except CORRUPT_ARCHIVE_ERRORS:
                digests.append(
                    _compute_digest(
                        chunk
                        for part in parts
                        for chunk in _read_compressed_chunks(part)
                    )
                )
        for name in digests[0]:
            batch = batch.append_column(
                name, pa.array([digest[name] for digest in digests])
            )
        yield batch


def join_parts(batches: Batches) -> Batches:
    """Concatenate each row's ``parts`` into ``file_path``, unless it exists, and update their paths and offsets.

    Concatenated gzip files form a valid gzip file, and each member can still be read independently.
    """
    for batch in filter(len, batches):
        updated_parts = []
        for target_path, parts in zip(
            batch["file_path"].to_pylist(), batch["parts"].to_pylist(), strict=True
        ):
            if not is_file(target_path):
                with AtomicFileWriter(target_path) as sink:
                    sink.writelines(
                        chain.from_iterable(map(_read_compressed_chunks, parts))
                        if parts
                        else [EMPTY_ARCHIVE]
                    )
            offsets = accumulate((part["size"] for part in parts), initial=0)
            updated_parts.append(
                [
                    {**part, "path": target_path, "offset": offset}
                    for part, offset in zip(parts, offsets, strict=False)
                ]
            )
        yield batch.set_column(
            batch.schema.get_field_index("parts"),
            "parts",
            pa.array(updated_parts, batch["parts"].type),
        )


@contextmanager
def _open_part(part: dict) -> Iterator[pa.NativeFile]:
    with open_file(part["path"]) as source:
        yield (
            source
            if part["offset"] is None
            else source.get_stream(part["offset"], part["size"])
        )


def _read_compressed_chunks(part: dict) -> Iterator[bytes]:
    with _open_part(part) as source:
        while chunk := source.read(CHUNK_BYTES):
            yield chunk


def _read_decompressed_chunks(part: dict) -> Iterator[bytes]:
    """Yield the part's decompressed content in chunks aligned to line boundaries."""
    with _open_part(part) as source, gzip.GzipFile(
        mode="rb", fileobj=source
    ) as gzip_file:
        while chunk := gzip_file.read(CHUNK_BYTES):
            yield chunk + gzip_file.readline()


def _read_line_batches(part: dict) -> Iterator[list[bytes | None]]:
    try:
        for chunk in _read_decompressed_chunks(part):
            yield chunk.removesuffix(b"\n").split(b"\n")
    except CORRUPT_ARCHIVE_ERRORS:
        yield [None]


def _group_content_by_key(
    batches: Batches, key: list[str]
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Group consecutive rows by key, yielding each key and its ``line`` values as newline-delimited chunks."""
    for key_values, keyed_chunks in groupby(
        _iter_keyed_chunks(batches, key), itemgetter(0)
    ):
        yield key_values, map(itemgetter(1), keyed_chunks)


def _iter_keyed_chunks(
    batches: Batches, key: list[str]
) -> Iterator[tuple[tuple, bytes]]:
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in key])
        group_boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        lines = batch["line"].to_numpy(zero_copy_only=False)
        for start, end in pairwise([0, *group_boundaries, len(batch)]):
            yield tuple(keys[start].tolist()), b"\n".join(lines[start:end]) + b"\n"


def _compute_digest(chunks: Iterable[bytes]) -> dict:
    digest = hashlib.md5(usedforsecurity=False)
    byte_count = 0
    line_count = 0
    for chunk in chunks:
        digest.update(chunk)
        byte_count += len(chunk)
        line_count += chunk.count(b"\n") + (not chunk.endswith(b"\n"))
    return {
        "file_hash": digest.hexdigest(),
        "byte_count": byte_count,
        "line_count": line_count,
    }


def _to_record_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])
