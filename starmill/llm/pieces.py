"""Cached tokenization that encodes each distinct word in a partition only once.

The usual BPE pre-tokenization patterns never let a token span a word and the whitespace, comma or
period after it. Texts can therefore be split at those boundaries and the pieces tokenized
independently, with the same result. Most pieces are cache hits, so their token ids are just copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.arrays import binary_array, to_byte_strings, flatten_bytes

TOKEN_DTYPE = np.dtype("<i4")

# Per-task size limit for the cache of pieces and their token ids, roughly 1.5 million words.
REMEMBERED_BYTES = 64 * 1024**2

_OTHER, _WHITE, _STOP, _VISIBLE, _ALPHANUMERIC = range(5)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def _classify_byte(byte: bytes) -> int:
    if byte <= b" ":
        return _WHITE if byte.isspace() else _OTHER
    return _ALPHANUMERIC if byte.isalnum() else _STOP if byte in b",." else _VISIBLE


_BYTE_CLASS_TABLE = bytes(_classify_byte(bytes([byte])) for byte in range(256))


class PieceEncoder:
    """Caching text encoder. ``encode_pieces`` must return each piece's token ids as ``TOKEN_DTYPE`` bytes."""

    def __init__(
        self, encode_pieces: Callable[[Sequence[bytes]], Iterable[bytes]]
    ) -> None:
        self._encode_pieces = encode_pieces
        self._known = _build_cache_entries(pa.array([], pa.large_binary()), [])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Nulls are treated as empty."""
        data, offsets = flatten_bytes(texts)
        bounds = _piece_bounds(data, offsets)
        pieces = binary_array(data, bounds).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(pieces.dictionary).take(pieces.indices)
        )
        return (
            np.frombuffer(ids, TOKEN_DTYPE),
            id_offsets[np.searchsorted(bounds, offsets)] // TOKEN_DTYPE.itemsize,
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct pieces, encoding and caching any misses."""
        while self._known.nbytes > REMEMBERED_BYTES:
            # Frequent pieces are cached early, so evict the newer half.
            self._known = self._known[: len(self._known) // 2]
        piece_indices = (
            pc.index_in(self._known["piece"], pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_batches(
            [
                self._known,
                _build_cache_entries(
                    misses, self._encode_pieces(to_byte_strings(misses))
                ),
            ]
        )
        return self._known["ids"].take(cache_indices)


def _build_cache_entries(pieces: pa.Array, ids: Iterable[bytes]) -> pa.RecordBatch:
    return pa.record_batch({"piece": pieces, "ids": pa.array(ids, pa.large_binary())})


def _piece_bounds(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return piece boundaries: text starts, whitespace run starts, and commas or periods after an alphanumeric."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    raw = np.frombuffer(data, np.uint8)
    previous = byte_classes[:-1]
    current = byte_classes[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (current == _WHITE) & (previous >= _STOP) | (current == _STOP) & (
        previous == _ALPHANUMERIC
    )
    after_multibyte = np.flatnonzero(is_start[1:] & (raw > 127)) + 1
    is_start[
        after_multibyte[np.isin(raw[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)
