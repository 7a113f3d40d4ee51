"""Recompression of a token sequence, based on Jeż, "Recompression" (JACM 2016).

Rounds alternate between replacing runs of one symbol and replacing left-right symbol pairs with new
symbols. A new symbol's name is a hash of its parts, and whether it is a left or right symbol is
derived from its name and the round. All tasks therefore agree on names without sharing a dictionary.

Each symbol tracks its dependency span, the range of tokens that determined it. Every occurrence of
those tokens produces the same symbol. A symbol is interior to any window that contains its span.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from yearweave.llm.blocks import combine_hashes, run_starts


class Symbols(NamedTuple):
    """Symbols that each represent `length` tokens and depend on the tokens in [`start`, `stop`)."""

    name: np.ndarray
    length: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def take(self, indexes: np.ndarray) -> "Symbols":
        """Return the symbols at the given indexes."""
        return Symbols(*(field[indexes] for field in self))


def window_symbols(tokens: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the name and occurrence index of a long interior symbol for each token window.

    Longer symbols are preferred, up to a seventh of the window (at most 31 tokens). Ties go to the
    symbol that is interior to the most windows. The selection depends only on the window's
    contents, so identical windows get the same name.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*interior_symbols(tokens, window), strict=True))
    )
    length = np.minimum(symbols.length, min(window // 7, 31)).astype(np.uint64)
    slack = np.minimum(window - (symbols.stop - symbols.start), 255).astype(np.uint64)
    score = (length << 27) | (slack << 19) | (symbols.name >> 45)
    rank = (score << 32) | np.arange(len(score), dtype=np.uint64)
    n_windows = len(tokens) - window + 1
    first = np.maximum(symbols.stop - window, 0)
    last = np.minimum(symbols.start, n_windows - 1)
    selected = _covering_maximum(first, last, rank, n_windows).astype(np.uint32)
    return symbols.name[selected], selected


def interior_symbols(tokens: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the tokens, then each round's new symbols whose dependency spans fit in a window."""
    positions = np.arange(len(tokens), dtype=np.int32)
    symbols = Symbols(tokens, np.ones(len(tokens), np.int32), positions, positions + 1)
    yield symbols
    for step in count():
        if step % 2:
            symbols, is_new = _compress_pairs(symbols, window, step)
        else:
            symbols, is_new = _compress_runs(symbols, window)
        fits_window = symbols.stop - symbols.start <= window
        if not fits_window.any():
            return
        yield symbols.take(np.flatnonzero(is_new & fits_window))


def _compress_runs(symbols: Symbols, window: int) -> tuple[Symbols, np.ndarray]:
    """Replace each maximal run with one symbol, which depends on both neighbours of the run."""
    first = run_starts(symbols.name)
    run_lengths = np.diff(first, append=len(symbols.name)).astype(np.int32)
    name = symbols.name[first]
    is_new = run_lengths > 1
    name[is_new] = combine_hashes(name[is_new], run_lengths[is_new].astype(np.uint64))
    spans = _dependency_spans(symbols, first - 1, first + run_lengths, window)
    return Symbols(name, symbols.length[first] * run_lengths, *spans), is_new


def _compress_pairs(
    symbols: Symbols, window: int, step: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each left symbol with the right symbol that immediately follows it.

    An unpaired left symbol depends on its successor, and an unpaired right one on its predecessor.
    """
    is_left = combine_hashes(symbols.name, np.uint64(step)).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] > is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    name = symbols.name[first]
    length = symbols.length[first]
    is_new = is_pair_start[first]
    pairs = np.flatnonzero(is_new)
    name[pairs] = combine_hashes(name[pairs], symbols.name[first[pairs] + 1])
    length[pairs] += symbols.length[first[pairs] + 1]
    last = first + is_left[first]
    return (
        Symbols(name, length, *_dependency_spans(symbols, last - 1, last, window)),
        is_new,
    )


def _dependency_spans(
    symbols: Symbols, first: np.ndarray, last: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combined dependency spans of the symbols from `first` to `last`, inclusive.

    A range that extends past either end of the sequence gets a span longer than a window.
    """
    starts = np.insert(symbols.start, 0, symbols.start[0] - window)
    stops = np.append(symbols.stop, symbols.stop[-1:] + window)
    return starts[first + 1], stops[last]


def _covering_maximum(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value of the ranges [`first`, `last`] containing it.

    Uses a reverse sparse table: each range is covered by two intervals of power-of-two width, and
    the maxima are then pushed down level by level.
    """
    level = np.frexp((last - first + 1).astype(np.float32))[1].astype(np.int64) - 1
    table = np.zeros((level.max() + 1, size), np.uint64)
    np.maximum.at(table.reshape(-1), level * size + first, values)
    np.maximum.at(table.reshape(-1), level * size + last + 1 - (1 << level), values)
    for parent_level in reversed(range(1, len(table))):
        parent = table[parent_level]
        child = table[parent_level - 1]
        half = 1 << (parent_level - 1)
        np.maximum(child, parent, out=child)
        np.maximum(child[half:], parent[:-half], out=child[half:])
    return table[0]
