"""Byte-level BPE encoding using an inverted index of pair positions.

Instead of merging word by word, each task concatenates the new words in its partition, one chunk at a
time, and indexes the position of every adjacent pair by merge rank. Merges are then applied in
ascending rank order, each vectorized over all its positions. New pairs formed with neighbouring
symbols are added to the index under their own, higher, ranks. No shuffle is required.

The output matches the ``tokenizers`` library for the same file. Only that library's pre-tokenizer
is used, because which characters count as letters depends on its Unicode tables.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.arrays import (
    binary_array,
    to_byte_strings,
    flatten_bytes,
    list_array,
    map_chunks,
    sizes_to_offsets,
    run_offsets,
    struct_array,
)
from starmill.llm.pieces import TOKEN_DTYPE, PieceEncoder

# Bytes that map to themselves in a vocabulary file; the rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Latin letters with an optional leading space form a single word in every Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ž]+")

_NO_RANK = -1


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary. ``tokens`` maps ids to bytes and ends with an empty sentinel."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added: dict[str, int]

    @property
    def gap(self) -> int:
        """A sentinel value that is not a valid token id and never merges."""
        return len(self.tokens) - 1

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair does not merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], _NO_RANK
        )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if it is not plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in ids.items()
        if token not in added
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added.items()}

    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    known_tokens = set(char_to_byte)
    for left, right in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merges of {path} do not each make a new token from earlier ones"
            )
        known_tokens.add(left + right)
    pairs = np.array(
        [ids[left] << 32 | ids[right] for left, right in merges] + [2**63 - 1]
    )
    return Vocabulary(
        tokens=pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        ),
        byte_ids=np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            TOKEN_DTYPE,
        ),
        pairs=np.sort(pairs),
        pair_ranks=np.argsort(pairs).astype(np.int32),
        merged_ids=np.array([ids[left + right] for left, right in merges], TOKEN_DTYPE),
        added=added,
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as an array of token ids. Null or empty text yields an empty array.

    No special tokens are inserted, but any that appear literally in the text map to their ids. Nothing is
    truncated, and overlapping pairs of equal rank merge leftmost first. The ids depend only on the text,
    so duplicate rows, other columns and empty tables need no special handling.
    """

    def create_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = PieceEncoder(partial(encode_pieces, vocabulary))
        return lambda texts: list_array(*encoder(texts))

    return map_chunks(text, create_encoder, "array<int>")


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null or empty array yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    return map_chunks(ids, lambda: partial(_decode, vocabulary), "string")


def encode_and_decode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode text in a single pass, returning a struct of ``ids`` and ``decoded``."""

    def create_round_trip_fn() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _round_trip, vocabulary, PieceEncoder(partial(encode_pieces, vocabulary))
        )

    return map_chunks(
        text, create_round_trip_fn, "struct<ids: array<int>, decoded: string>"
    )


def encode_pieces(vocabulary: Vocabulary, pieces: Sequence[bytes]) -> np.ndarray:
    """Return each piece's token ids as ``TOKEN_DTYPE`` bytes, using one pair index for all pieces."""
    words, piece_offsets, added_ids = [], [0], {}
    for parts in _pretokenize(vocabulary, pieces):
        for part in parts:
            if isinstance(part, int):
                added_ids[len(words)] = part
            words.append(" " if isinstance(part, int) else part)
        piece_offsets.append(len(words))
    data, offsets = flatten_bytes(pa.array(words, pa.large_string()))
    symbols = np.insert(
        vocabulary.byte_ids[np.frombuffer(data, np.uint8)], offsets, vocabulary.gap
    )
    gap_positions = offsets + np.arange(len(offsets))
    symbols[gap_positions[list(added_ids)] + 1] = list(added_ids.values())
    symbols = _PairIndex(symbols, vocabulary).merge_all()
    token_positions = np.flatnonzero(symbols != vocabulary.gap)
    return to_byte_strings(
        binary_array(
            symbols[token_positions],
            np.searchsorted(token_positions, gap_positions[piece_offsets])
            * TOKEN_DTYPE.itemsize,
        )
    )


class _PairIndex:
    """A doubly linked list of symbols, with an index from merge rank to pair start positions.

    The gap sentinel appears at both ends and between words. Deletion is lazy: a position stays in
    the index after its pair is invalidated, and is skipped when its rank is processed.
    """

    def __init__(self, symbols: np.ndarray, vocabulary: Vocabulary) -> None:
        self._symbols = symbols
        self._vocabulary = vocabulary
        positions = np.arange(len(symbols))
        self._before = positions - 1
        self._after = positions + 1
        self._rank_at = np.full(len(symbols), _NO_RANK, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._enter(positions[:-1])

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols. The right symbol of each merged pair becomes a gap."""
        while self._active:
            rank = heappop(self._active)
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[self._rank_at[positions] == rank]
            if len(positions):
                self._merge(
                    self._without_overlaps(positions), self._vocabulary.merged_ids[rank]
                )
        return self._symbols

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._symbols[positions], self._symbols[self._after[positions]]
        )
        self._rank_at[positions] = ranks
        order = np.argsort(ranks)
        positions, ranks = positions[order], ranks[order]
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist()), strict=True
        ):
            if rank in self._positions:
                self._positions[rank].append(positions[start:end])
            elif rank != _NO_RANK:
                self._positions[rank] = [positions[start:end]]
                heappush(self._active, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair from the left in a run such as ``aaaaa``."""
        if self._symbols[positions[0]] != self._symbols[self._after[positions[0]]]:
            return positions
        positions, indices = np.sort(positions), np.arange(len(positions))
        is_run_start = self._before[positions] != np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _merge(self, left: np.ndarray, merged_id: int) -> None:
        right = self._after[left]
        following = self._after[right]
        self._symbols[left], self._symbols[right], self._rank_at[right] = (
            merged_id,
            self._vocabulary.gap,
            _NO_RANK,
        )
        self._after[left], self._before[following] = following, left
        preceding = self._before[left]
        self._enter(
            np.concatenate([left, preceding[self._symbols[preceding] != merged_id]])
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_features = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(re.search(r"\S[\s,.]", token["content"]) for token in added_tokens),
    ]
    tokenizer_spec = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return tokenizer_spec == ("BPE", "ByteLevel", True) and not any(
        unsupported_features
    )


def _pretokenize(
    vocabulary: Vocabulary, pieces: Sequence[bytes]
) -> Iterator[list[str | int]]:
    """Split each piece into words, which merges never cross. Added tokens are returned as ids."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    added_pattern = "|".join(
        map(re.escape, sorted(vocabulary.added, key=len, reverse=True))
    )
    added_regex = re.compile(f"({added_pattern or '(?!)'})")
    for piece in pieces:
        words = []
        for part in added_regex.split(piece.decode(errors="replace")):
            if part in vocabulary.added:
                words.append(vocabulary.added[part])
            elif _PLAIN_WORD.fullmatch(part):
                words.append(part)
            else:
                words.extend(
                    part[start:end]
                    for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
                )
        yield words


def _decode(vocabulary: Vocabulary, lists: pa.Array) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        vocabulary.tokens.take(
            np.where((ids < 0) | (ids > vocabulary.gap), vocabulary.gap, ids)
        )
    )
    text_bytes = binary_array(
        data, offsets[sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.array(
        [text.decode(errors="replace") for text in to_byte_strings(text_bytes)],
        pa.string(),
    )


def _round_trip(
    vocabulary: Vocabulary, encoder: PieceEncoder, texts: pa.Array
) -> pa.Array:
    ids = list_array(*encoder(texts))
    return struct_array(ids=ids, decoded=_decode(vocabulary, ids))
