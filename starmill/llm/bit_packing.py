"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

All integers are little-endian, and token ids are packed least significant bit first::

    blocks            a fixed number of token ids per block; each block is byte-aligned
    block offsets     uint64: byte offset of each block, followed by the end of the last block
    document starts   uint64: token offset of each document, followed by the total token count
    document ids      int64: ascending; documents with a null id come first and have no entry
    footer            bit width, ids per block, counts of blocks, documents and document ids, magic bytes

Any range of token ids can be fetched in a single read and unpacked with vectorized operations.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import sizes_to_offsets

IDS_PER_BLOCK = 65_536

_MAGIC = b"TOKBITS1"
_FOOTER_FORMAT = "<5Q8s"


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(token_ids: np.ndarray, width: int) -> bytes:
    """Pack token ids into ``width`` bits each (1 to 32). Raise ``ValueError`` if an id does not fit."""
    if (
        not 1 <= width <= 32
        or token_ids.min(initial=0) < 0
        or int(token_ids.max(initial=0)) >> width
    ):
        raise ValueError(f"the ids cannot be stored in {width} bits")
    # 64 ids fill exactly ``width`` 64-bit words, so each of the 64 columns has a fixed word index and bit shift.
    columns = (
        np.pad(token_ids.astype(np.uint64), (0, -len(token_ids) % 64)).reshape(-1, 64).T
    )
    words = np.zeros((width, columns.shape[1]), "<u8")
    for column_index, column in enumerate(columns):
        word_index, shift = divmod(column_index * width, 64)
        words[word_index] |= column << shift
        if shift + width > 64:
            words[word_index + 1] |= column >> (64 - shift)
    return words.T.tobytes()[: (len(token_ids) * width + 7) // 8]


def unpack_ids(data: bytes, bit_offsets: np.ndarray, width: int) -> np.ndarray:
    """Unpack the token ids that start at the given bit offsets in ``data``."""
    sliding_words = np.ndarray(len(data), "<i8", data + bytes(8), strides=(1,))
    return (
        (sliding_words[bit_offsets >> 3] >> (bit_offsets & 7)) & (2**width - 1)
    ).astype("<u4")


class TokenWriter:
    """Streaming writer for a packed token file. Documents must be added in ascending document id order."""

    def __init__(
        self, sink: BinaryIO, width: int, block_ids: int = IDS_PER_BLOCK
    ) -> None:
        self._sink = sink
        self._width = width
        self._block_ids = block_ids
        self._waiting = np.empty(0, np.int32)
        self._block_sizes: list[int] = []
        self._lengths = [np.empty(0, np.int64)]
        self._doc_ids = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Flush buffered tokens, write the index and footer, and return the document and token counts."""
        if len(self._waiting):
            self._write_block()
        doc_offsets = sizes_to_offsets(np.concatenate(self._lengths))
        doc_ids = np.concatenate(self._doc_ids)
        self._sink.write(
            np.concatenate([sizes_to_offsets(self._block_sizes), doc_offsets, doc_ids])
            .astype("<i8")
            .tobytes()
        )
        counts = len(self._block_sizes), len(doc_offsets) - 1, len(doc_ids)
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, self._width, self._block_ids, *counts, _MAGIC)
        )
        return len(doc_offsets) - 1, int(doc_offsets[-1])

    def _write_block(self) -> None:
        block, self._waiting = (
            pack_ids(self._waiting[: self._block_ids], self._width),
            self._waiting[self._block_ids :],
        )
        self._sink.write(block)
        self._block_sizes.append(len(block))


class TokenReader:
    """Random-access reader for an open packed token file. Document ``i`` spans tokens ``starts[i]:starts[i + 1]``."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer_offset = source.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = (
            source.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
            if footer_offset >= 0
            else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        self.width, self._block_ids, num_blocks, num_docs, num_doc_ids, _ = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        index_bytes = 8 * (num_blocks + 1 + num_docs + 1 + num_doc_ids)
        index = np.frombuffer(
            source.read_at(index_bytes, footer_offset - index_bytes), "<i8"
        )
        self._block_offsets, self.starts, self._named = np.split(
            index, [num_blocks + 1, len(index) - num_doc_ids]
        )
        self._source = source
        self._nameless = num_docs - num_doc_ids

    @property
    def doc_ids(self) -> pa.Array:
        """The document ids in file order, with nulls for documents that have no id."""
        return pa.concat_arrays(
            [pa.nulls(self._nameless, pa.int64()), pa.array(self._named)]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start:stop``, reading only the bytes that contain them."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(f"the file has no ids {start}:{stop}")
        if start == stop:
            return np.empty(0, "<u4")
        block_indices = np.arange(
            start // self._block_ids, (stop - 1) // self._block_ids + 1
        )
        counts_per_block = np.diff(
            np.maximum(block_indices * self._block_ids, start), append=stop
        )
        base_bit_offsets = (
            8 * self._block_offsets[block_indices]
            - block_indices * self._block_ids * self.width
        )
        bit_offsets = (
            np.repeat(base_bit_offsets, counts_per_block)
            + np.arange(start, stop) * self.width
        )
        start_byte = int(bit_offsets[0]) // 8
        stop_byte = (int(bit_offsets[-1]) + self.width + 7) // 8
        return unpack_ids(
            self._source.read_at(stop_byte - start_byte, start_byte),
            bit_offsets - 8 * start_byte,
            self.width,
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``. Raise ``KeyError`` if it is not found."""
        index = int(np.searchsorted(self._named, doc_id))
        if index == len(self._named) or self._named[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.starts[self._nameless + index :][:2].tolist())
