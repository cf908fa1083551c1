"""Arrow and numpy helpers for the work inside tasks.

Texts are handled a few megabytes at a time, as flat arrays with offsets. That keeps Python out of
the inner loops, and a task's memory independent of the size of its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

CHUNK_BYTES = 5 * 1024**2


def iter_chunks(batches: Iterable[Rows], limit: int = CHUNK_BYTES) -> Iterator[Rows]:
    """The same rows in non-empty chunks of at most ``limit`` bytes. A larger row comes alone, and whole."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > limit:
            half = len(batch) // 2
            yield from iter_chunks([batch[:half], batch[half:]], limit)
        elif len(batch):
            yield batch
            _release_memory()


def map_chunks(
    values: Column | str,
    start: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    limit: int = CHUNK_BYTES,
) -> Column:
    """A column computed from chunks of ``values``. Each task calls ``start`` once for the function to apply."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(start(), iter_chunks(batches, limit))
        _release_memory()

    # The mark only keeps the optimiser from copying the call into every expression that uses its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(values)


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Strings or binaries end to end, null as empty, and the offsets at which they start and end."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of ``flat_bytes``; the bytes are not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_strings(values: pa.Array) -> np.ndarray:
    """Strings or binaries as Python ``bytes``, null as ``None``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list for each pair of neighbouring offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Columns of equal length as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    starts = np.ones(len(values) + 1, bool)
    starts[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every number in every range, as the index of its range and the number itself."""
    offsets = sizes_to_offsets(stops - starts)
    owners = offsets_to_segment_ids(offsets)
    return owners, np.arange(offsets[-1]) + (starts - offsets[:-1])[owners]


def _release_memory() -> None:
    """A worker outlives its task, and its allocators would keep all that it once needed from the executor."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
