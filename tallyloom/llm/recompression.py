"""Recompression of a word sequence, used to select a representative symbol for each window.

Each round first replaces every run of equal symbols with a single symbol. It then partitions the
alphabet into left and right sets and replaces every adjacent left-right pair with a new symbol
(Jeż, "Recompression: a simple and powerful technique for word equations", 2016). Symbol names and
the partition are derived from content hashes, so all tasks agree without a shared dictionary.

Identical passages compress identically except near their boundaries. To bound this effect, each
symbol tracks its *context*: the range of words that determined its creation. A symbol whose context
lies within a window is *interior* to it, and also appears in every other occurrence of that window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's ``name``, word range ``start:end`` and context ``low:high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at ``indices``."""
        return Symbols(*(field[indices] for field in self))


def select_window_symbols(
    word_hashes: np.ndarray, window_size: int, rounds: int
) -> np.ndarray:
    """Return the name of the longest interior symbol in each sliding window of ``word_hashes``.

    The selection depends only on the window's words. Every window has an interior symbol, since
    single words are always interior.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*_iter_new_symbols(word_hashes, rounds), strict=True))
    )
    symbols = symbols.take(np.flatnonzero(symbols.high - symbols.low <= window_size))
    lengths = np.minimum(symbols.end - symbols.start, 0xFFF).astype(np.uint64)
    rank_keys = (
        lengths << 52
        | symbols.name >> 44 << 32
        | np.arange(len(lengths), dtype=np.uint64)
    )
    # Offset positions by the window size, since early symbols also fit windows that start before 0.
    best_keys = _range_maxima(
        symbols.high,
        symbols.low + window_size + 1,
        rank_keys,
        len(word_hashes) + window_size,
    )
    return symbols.name[best_keys[window_size : len(word_hashes) + 1] & 0xFFFFFFFF]


def _iter_new_symbols(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the initial word symbols, then the new run and pair symbols from each round."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    yield symbols
    for round_index in range(rounds):
        symbols, run_indices = _compress_runs(symbols, word_hashes)
        yield symbols.take(run_indices)
        symbols, pair_indices = _compress_pairs(symbols, round_index)
        yield symbols.take(pair_indices)


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    first, last = _group_bounds(symbols.name[:-1] == symbols.name[1:])
    start = symbols.start[first]
    end = symbols.end[last]
    # The adjacent word usually determines where a run ends. If not, include the neighbor's context.
    depends_on_left = word_hashes.take(start - 1, mode="clip") == word_hashes[end - 1]
    depends_on_right = word_hashes.take(end, mode="clip") == word_hashes[start]
    low = np.minimum(symbols.low.take(first - depends_on_left, mode="clip"), start - 1)
    high = np.maximum(symbols.high.take(last + depends_on_right, mode="clip"), end + 1)
    names = symbols.name[first]
    run_indices = np.flatnonzero(last > first)
    names[run_indices] = _hash_pair(
        names[run_indices], (last[run_indices] - first[run_indices]).astype(np.uint64)
    )
    return Symbols(names, start, end, low, high), run_indices


def _compress_pairs(symbols: Symbols, round_index: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name >> round_index % 64 & 1).astype(bool)
    first, last = _group_bounds(is_left[:-1] & ~is_left[1:])
    # An unpaired symbol's context includes that of the neighbor it could have paired with.
    low = symbols.low.take(first - ~is_left[first], mode="clip")
    high = symbols.high.take(last + is_left[last], mode="clip")
    names = symbols.name[first]
    pair_indices = np.flatnonzero(last > first)
    names[pair_indices] = _hash_pair(
        names[pair_indices], symbols.name[last[pair_indices]]
    )
    return (
        Symbols(names, symbols.start[first], symbols.end[last], low, high),
        pair_indices,
    )


def _group_bounds(merge_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each group of merged adjacent elements."""
    boundaries = np.flatnonzero(np.concatenate(([True], ~merge_with_next, [True])))
    return boundaries[:-1], boundaries[1:] - 1


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two values into one hash using the SplitMix64 finalizer."""
    mixed = left * _GOLDEN_RATIO + right
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _range_maxima(
    start: np.ndarray, end: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges ``start:end`` that cover it.

    Uses a reverse sparse table: each range is covered by two power-of-two blocks, and each block's
    value is pushed down to its two halves.
    """
    levels = np.frexp(end - start)[1] - 1
    sparse_table = np.zeros((levels.max() + 1, size), dtype=values.dtype)
    for block_start in (start, end - (1 << levels)):
        np.maximum.at(sparse_table.reshape(-1), levels * size + block_start, values)
    for level in range(len(sparse_table) - 1, 0, -1):
        parents = sparse_table[level]
        children = sparse_table[level - 1]
        child_size = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return sparse_table[0]
