"""Document-level text quality features for any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import flatten_bytes, offsets_to_segment_ids, run_offsets
from starmill.llm.words import WHITESPACE_RULE, Words, split_words

# Each byte class gives one feature: its fraction of the text. Non-ASCII characters are counted by their lead byte.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,!?"),
    "line_ends": b"\n",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letter",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``FEATURES``. Nulls are treated as empty.

    All features except ``words`` and ``word_length`` are fractions of the text's bytes or words.
    """
    data, offsets = flatten_bytes(texts)
    class_ids = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    features = {
        name: _segment_means(class_ids == class_id, offsets)
        for class_id, name in enumerate(_BYTE_CLASSES)
    }
    words = split_words(texts, WHITESPACE_RULE.lower())
    features |= _word_shape_features(words) | _repetition_features(words)
    return np.column_stack([features[name] for name in FEATURES])


def _word_shape_features(words: Words) -> dict[str, np.ndarray]:
    lengths = np.diff(words.bounds) - 1
    byte_values = np.frombuffer(words.spaced, np.uint8)
    is_letter = (byte_values >= ord("a")) & (byte_values <= ord("z")) | (
        byte_values > 127
    )
    return {
        "words": words.counts,
        "word_length": _segment_means(lengths, words.firsts),
        "short_words": _segment_means(lengths <= _SHORT_WORD_BYTES, words.firsts),
        "long_words": _segment_means(lengths >= _LONG_WORD_BYTES, words.firsts),
        "words_without_letter": _segment_means(
            ~np.logical_or.reduceat(is_letter, words.bounds[:-1]), words.firsts
        ),
    }


def _repetition_features(words: Words) -> dict[str, np.ndarray]:
    word_ids, vocabulary = words.numbered()
    base = len(vocabulary) + 1
    next_ids = np.roll(word_ids, -1)
    next_ids[words.firsts[1:][words.counts > 0] - 1] = len(vocabulary)
    # The text index is the most significant part of the key, so sorting keeps each text's words in its own segment.
    unigram_keys = offsets_to_segment_ids(words.firsts) * base + word_ids
    unigram_counts = _count_occurrences(unigram_keys)
    bigram_counts = _count_occurrences(unigram_keys * base + next_ids)
    return {
        "distinct_words": _segment_means(unigram_counts > 0, words.firsts),
        "commonest_word": _segment_reduce(np.maximum, unigram_counts, words.firsts)
        / np.maximum(words.counts, 1),
        "doubled_words": _segment_means(word_ids == next_ids, words.firsts),
        "distinct_word_pairs": _segment_means(bigram_counts > 0, words.firsts),
    }


def _count_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return an array aligned with the sorted keys, with each key's count at its first position and 0 elsewhere."""
    runs = run_offsets(np.sort(keys))
    counts = np.zeros(len(keys), np.int64)
    counts[runs[:-1]] = np.diff(runs)
    return counts


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _segment_reduce(np.add, values, offsets) / np.maximum(np.diff(offsets), 1)


def _segment_reduce(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    results = np.zeros(len(offsets) - 1, np.int32)
    results[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=np.int32)
    return results
