"""Subset-sum search over series. Each series is a matrix row, with NaN for missing values."""

from collections.abc import Iterator
from itertools import chain, combinations_with_replacement
from typing import NamedTuple

import numpy as np

# Half a unit of the last published decimal.
_ROUNDING_ERROR = 0.0005

# Beyond the exhaustively searched sizes, try every subset of this many top-ranked parts.
_MAX_TOP_CANDIDATES = 12

# Number of values processed per batch. Affects memory usage only, not results.
_VALUES_PER_BATCH = 2**19


class MatchCriteria(NamedTuple):
    """Thresholds for deciding whether a sum matches a target series."""

    tolerance: np.ndarray | float
    """Relative difference allowed in each cell."""
    max_bias: float = 0.0
    """Maximum relative bias allowed, as a constant factor across all cells."""
    min_share: float = 0.6
    """Minimum fraction of shared cells that must agree."""


class SumMatch(NamedTuple):
    """Row indices of parts that sum to a target series, with match statistics."""

    parts: tuple[int, ...]
    shared_cells: int
    agreeing_cells: int
    miss: float


class TileParts:
    """The candidate parts of one tile, each assigned to a block by `blocks`."""

    def __init__(self, series: np.ndarray, blocks: np.ndarray):
        # Sort large parts first in each block so the bounds on the remaining ones tighten quickly.
        self._rows = np.lexsort((-np.nansum(abs(series), axis=1), blocks))
        self._series, self._blocks = series[self._rows], blocks[self._rows]
        reversed_series = self._series[::-1]
        self._least, self._most = (
            ufunc.accumulate(reversed_series)[::-1] for ufunc in (np.fmin, np.fmax)
        )
        self._all_have = np.logical_and.accumulate(~np.isnan(reversed_series))[::-1]

    def best_fits(
        self, target: np.ndarray, sizes: range, criteria: MatchCriteria
    ) -> list[SumMatch]:
        """Return the top two matching subsets of the given sizes that use every block, best first.

        Two are enough to identify the best match and detect a tie. If `sizes` covers multi-part
        sums, larger subsets proposed by a least-squares fit are also considered.
        """
        blocks = np.unique(self._blocks).tolist()
        candidates = [
            self._sets(target, sorted(blocks + list(extra_blocks)), 0, criteria)
            for size in sizes
            if size >= len(blocks) and min_agreeing_cells(size) <= len(target)
            for extra_blocks in combinations_with_replacement(
                blocks, size - len(blocks)
            )
        ]
        if 2 < sizes.stop <= len(self._series):
            candidates.append([_build_candidate_subsets(target, self._series)])
        matches = {}
        for subsets, sums in chain.from_iterable(candidates):
            for index, *stats in _find_top_two_fits(target, sums, subsets, criteria):
                parts = tuple(sorted(self._rows[subsets[index]].tolist()))
                matches[parts] = SumMatch(parts, *stats)
        return sorted(
            matches.values(), key=lambda m: (-m.agreeing_cells, len(m.parts), m.miss)
        )[:2]

    def _sets(
        self,
        target: np.ndarray,
        blocks: list[int],
        n_remaining: int,
        criteria: MatchCriteria,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of subsets with one part per listed block, along with their sums.

        Subsets that cannot match the target after adding `n_remaining` more parts are pruned.
        """
        if not blocks:
            yield np.zeros((1, 0), int), np.zeros((1, len(target)))
            return
        size = len(blocks) + n_remaining
        margin = error_margin(abs(target), criteria, size)
        is_significant = abs(target) > zero_threshold(size)
        start, stop = np.searchsorted(self._blocks, [blocks[-1], blocks[-1] + 1])
        stop = min(stop, len(self._series) - n_remaining)
        for prefixes, subtotals in self._sets(
            target, blocks[:-1], n_remaining + 1, criteria
        ):
            for batch in _iter_batches(
                np.arange(len(prefixes)), len(target) * max(stop - start, 1)
            ):
                starts = np.clip(
                    prefixes[batch].max(axis=1, initial=-1) + 1, start, stop
                )
                batch_indices, next_parts = _expand_ranges(starts, stop)
                lower = upper = sums = (
                    subtotals[batch[batch_indices]] + self._series[next_parts]
                )
                is_shared = is_significant & ~np.isnan(sums)
                if n_remaining:
                    lower, upper = (
                        sums + n_remaining * bound[next_parts + 1]
                        for bound in (self._least, self._most)
                    )
                    is_shared &= self._all_have[next_parts + 1]
                may_agree = (lower <= target + margin) & (upper >= target - margin)
                n_agreeing = np.count_nonzero(may_agree, axis=1)
                feasible = np.flatnonzero(n_agreeing >= min_agreeing_cells(size))
                n_shared = np.count_nonzero(
                    may_agree[feasible] | is_shared[feasible], axis=1
                )
                if len(
                    feasible := feasible[
                        n_agreeing[feasible] >= criteria.min_share * n_shared
                    ]
                ):
                    yield np.column_stack(
                        [prefixes[batch[batch_indices[feasible]]], next_parts[feasible]]
                    ), sums[feasible]


def error_margin(magnitude, criteria: MatchCriteria, size):
    """Return the maximum error at which a sum of up to `size` parts can match, including bias."""
    relative_tolerance = criteria.max_bias + criteria.tolerance * (
        1 + criteria.max_bias
    )
    return (_rounding_tolerance(size) + relative_tolerance * magnitude) * (1 + 1e-6)


def zero_threshold(size):
    """Return the magnitude below which a match with a sum of `size` parts is uninformative."""
    return 5 * _rounding_tolerance(size)


def min_agreeing_cells(size):
    """Return how many cells must agree to rule out a chance match for a sum of `size` parts."""
    return size + 2


def _rounding_tolerance(size):
    return _ROUNDING_ERROR * (size + 1)


def _build_candidate_subsets(
    target: np.ndarray, parts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return multi-part subsets of the top parts and longer ranking prefixes, with their sums."""
    ranking = _rank_parts(target, parts)
    top = ranking[:_MAX_TOP_CANDIDATES]
    masks = (np.arange(2 ** len(top))[:, None] >> np.arange(len(top))) & 1 > 0
    masks = masks[masks.sum(axis=1) > 1]
    sums = np.where(
        masks @ np.isnan(parts[top]), np.nan, masks @ np.nan_to_num(parts[top])
    )
    prefix_sums = np.cumsum(parts[ranking], axis=0)[len(top) :]
    subsets = [top[mask] for mask in masks]
    subsets += [ranking[: last + 1] for last in range(len(top), len(ranking))]
    return subsets, np.concatenate([sums, prefix_sums])


def _iter_batches(rows: np.ndarray, values_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(1, _VALUES_PER_BATCH // values_per_row)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `[start, stop)` ranges into parallel arrays of range indices and values."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (stops - np.cumsum(lengths))[range_indices],
    )


def _find_top_two_fits(
    target: np.ndarray, sums: np.ndarray, subsets, criteria: MatchCriteria
) -> list[tuple]:
    """Return the index, shared and agreeing cell counts, and error of the two best-fitting sums."""
    sizes = np.fromiter(map(len, subsets), int)
    is_shared = np.maximum(abs(sums), abs(target)) > zero_threshold(sizes[:, None])
    expected = target * _estimate_bias(target, sums, is_shared, criteria.max_bias)
    errors = abs(sums - expected) / (
        _rounding_tolerance(sizes[:, None]) + criteria.tolerance * abs(expected)
    )
    agrees = is_shared & (errors <= 1)
    n_shared = is_shared.sum(axis=1)
    n_agreeing = agrees.sum(axis=1)
    total_error = errors.sum(1, where=agrees)
    n_required = np.maximum(min_agreeing_cells(sizes), criteria.min_share * n_shared)
    matches = np.flatnonzero(n_agreeing >= n_required)
    best = matches[
        np.lexsort((total_error[matches], sizes[matches], -n_agreeing[matches]))[:2]
    ]
    return [
        (index, n_shared[index], n_agreeing[index], total_error[index])
        for index in best
    ]


def _estimate_bias(
    target: np.ndarray, sums: np.ndarray, is_shared: np.ndarray, max_bias: float
):
    if not (max_bias and len(sums)):
        return 1.0
    ratios = np.ma.masked_array(sums, ~is_shared) / np.ma.masked_invalid(target)
    return np.clip(np.ma.median(ratios, axis=1).filled(1), 1 - max_bias, 1 + max_bias)[
        :, None
    ]


def _rank_parts(target: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Rank parts by similarity to the target's shape, with those selected by an NNLS fit first."""
    is_nonzero = abs(target) > 0
    shares = np.nan_to_num(parts[:, is_nonzero] / target[is_nonzero])
    unit_vectors = shares / np.maximum(
        np.linalg.norm(shares, axis=1, keepdims=True), 1e-300
    )
    weights = _solve_nnls(unit_vectors, np.ones(is_nonzero.sum()))
    return np.lexsort((-unit_vectors.sum(axis=1), weights <= 1e-3 * weights.sum()))


def _solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares (NNLS) with the Lawson-Hanson active-set method."""
    weights = np.zeros(len(matrix))
    active = np.zeros(len(matrix), bool)
    for _ in range(3 * min(matrix.shape)):
        gains = np.where(active, 0, matrix @ (target - weights @ matrix))
        if gains.max() < 1e-9:
            break
        active[gains.argmax()] = True
        while True:
            trial = np.zeros(len(matrix))
            trial[active] = np.linalg.lstsq(matrix[active].T, target)[0]
            if not (negative := trial < 0).any():
                break
            weights += (trial - weights) * (
                weights[negative] / (weights - trial)[negative]
            ).min()
            active &= weights > 1e-12
        weights = trial
    return weights
