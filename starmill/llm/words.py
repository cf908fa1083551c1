"""Vectorized word splitting for batches of texts.

A splitting rule is a byte translation table that maps separators to spaces and may fold case.
Only ASCII bytes are translated, so multi-byte characters are preserved.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from starmill.llm.arrays import binary_array, to_byte_strings, flatten_bytes

SPACE = ord(" ")

# Matches the seed of Spark's ``xxhash64``, so strings hash identically in Python and in the JVM.
HASH_SEED = 42

# Split on ASCII whitespace, leaving words unchanged.
WHITESPACE_RULE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)

# Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
LOWERCASE_ALNUM_RULE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in a single buffer, each followed by one space.

    Word ``i`` starts at ``spaced[bounds[i]]``, and text ``j`` contains words ``firsts[j]:firsts[j + 1]``.
    """

    spaced: bytes
    bounds: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the word ids and vocabulary."""
        encoded = binary_array(self.spaced, self.bounds).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), pc.binary_slice(
            encoded.dictionary, 0, -1
        )


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Split the texts into words using ``rule``. Null texts produce no words."""
    data, offsets = flatten_bytes(texts)
    byte_values = np.insert(
        np.frombuffer(data.translate(rule), np.uint8), offsets[1:], SPACE
    )
    word_mask = byte_values != SPACE
    word_ends = np.flatnonzero(word_mask[:-1] & ~word_mask[1:]) + 1
    word_mask[word_ends] = True
    word_bytes = byte_values[word_mask]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
    return Words(
        word_bytes.tobytes(),
        word_offsets,
        np.searchsorted(word_ends, offsets + np.arange(len(offsets))),
    )


def find_word_starts(data: bytes, offsets: np.ndarray, rule: bytes) -> np.ndarray:
    """Return each word's start offset in concatenated texts delimited by ``offsets``, plus the final end offset."""
    word_mask = np.frombuffer(data.translate(rule), np.uint8) != SPACE
    is_start = np.concatenate([[True], ~word_mask])
    is_start[offsets] = True
    is_start[:-1] &= word_mask
    return np.flatnonzero(is_start)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each word."""
    return np.fromiter(
        map(xxh64_intdigest, to_byte_strings(words), repeat(HASH_SEED)),
        np.uint64,
        len(words),
    )
