"""Vectorized suffix array construction and search over word ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starmill.llm.arrays import run_offsets


@dataclass(frozen=True)
class SearchStep:
    """The suffix array ranges that match the query suffixes at ``starts`` after one search step.

    Ranks ``low:high`` match at least ``length`` words; the subrange ``next_low:next_high`` also matches the next word.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    next_low: np.ndarray
    next_high: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    suffixes = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols << 32 | np.roll(symbols, -1)
    prefix_length = 2
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        runs = run_offsets(keys[order])
        run_lengths = np.diff(runs)
        ranks[suffixes[tied]] = np.repeat(tied[runs[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[tied]] << 32 | ranks[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def search_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, query: np.ndarray
) -> Iterator[SearchStep]:
    """Match every suffix of ``query`` against the suffix array, yielding one step per word of match length.

    Negative symbols never match, and the query must end with one.
    """
    starts = np.flatnonzero(query >= 0)
    low, high = np.searchsorted(symbols[suffixes], [query[starts], query[starts] + 1])
    length = 0
    while (has_match := low < high).any():
        starts = starts[has_match]
        low = low[has_match]
        high = high[has_match]
        length = length + 1
        targets = query[starts + length]
        next_low = _lower_bound(symbols[length:], suffixes, low, high, targets)
        next_high = _lower_bound(
            symbols[length:], suffixes, next_low, high, targets + 1
        )
        yield SearchStep(length, starts, low, high, next_low, next_high)
        low, high = next_low, next_high


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first rank whose symbol is greater than or equal to its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffixes[mid]] < targets[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low
