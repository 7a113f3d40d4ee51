"""Compare a block of probes with a block of targets without materializing their cross join."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Subtracted from a match's log odds for each disagreeing cell. Each agreeing cell adds 1.
MISMATCH_PENALTY = 2

COUNTS_SCHEMA = pa.schema(
    {
        "name": "string",
        "target": "string",
        "shared_cells": "int64",
        "agreeing_cells": "int64",
    }
)

# Logarithms of doubles lie within 750 of zero, so this offset separates negative from positive values.
_SIGN_OFFSET = 2_000

# These margins ensure that floating-point error can only increase a count.
_ROUNDING, _SEARCH_MARGIN = 1e-9, 1e-4


class _SeriesBlock(NamedTuple):
    """Log magnitudes (`size`) sorted by `owner`, an index into `names`, and then by `cell`."""

    names: pa.Array
    owner: np.ndarray
    cell: np.ndarray
    size: np.ndarray


def compare_blocks(
    probes: pa.Table,
    targets: pa.Table,
    max_gap: float,
    tolerance: float,
    min_odds: float,
) -> pa.Table:
    """Return `COUNTS_SCHEMA` rows for pairs that share a cell and whose log odds may reach `min_odds`.

    Target values are sorted by cell and log magnitude, so each probe only scans those within
    `max_gap` of its own. The remaining values can only lower the odds, so only targets that reach
    `min_odds` in this scan are compared in full.
    """
    if not (len(probes) and len(targets)):
        return COUNTS_SCHEMA.empty_table()
    combined = pa.concat_tables([probes, targets], promote_options="default")
    indicators = (
        combined["indicator"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    years = combined["year"].to_numpy().astype(np.int64)
    cells, keys = pd.factorize(
        (indicators.astype(np.int64) << 32) + years - years.min(), sort=True
    )
    probe = _build_block(probes, cells[: len(probes)])
    target = _build_block(targets, cells[len(probes) :])

    probe_keys, target_keys = (
        block.cell * 2.0 * _SIGN_OFFSET + block.size for block in (probe, target)
    )
    order = np.argsort(target_keys)
    radius = max_gap + _SEARCH_MARGIN
    low, high = np.searchsorted(
        target_keys[order], [probe_keys - radius, probe_keys + radius]
    )
    probe_prev_cell, probe_delta = _compute_deltas(probe)
    owner, size, prev_cell, delta = (
        x[order] for x in (target.owner, target.size, *_compute_deltas(target))
    )
    target_index = target.owner * len(keys) + target.cell

    def find_candidates(rows: np.ndarray) -> np.ndarray:
        query_idx, match_idx = _expand_ranges(low[rows], high[rows])
        probe_idx = rows[query_idx]
        may_agree = (
            np.abs(probe.size[probe_idx] - size[match_idx]) <= tolerance + _ROUNDING
        )
        may_agree |= (
            np.abs(probe_delta[probe_idx] - delta[match_idx]) <= tolerance + _ROUNDING
        )
        may_agree |= probe_prev_cell[probe_idx] != prev_cell[match_idx]
        odds = np.bincount(
            owner[match_idx],
            np.where(may_agree, 1.0, -MISMATCH_PENALTY),
            len(target.names),
        )
        return np.flatnonzero(odds >= min_odds)

    def count_agreement(rows: np.ndarray) -> np.ndarray:
        candidates = find_candidates(rows)
        queries = (candidates[:, None] * len(keys) + probe.cell[rows]).ravel()
        query_idx, match_idx = _expand_ranges(
            np.searchsorted(target_index, queries),
            np.searchsorted(target_index, queries, "right"),
        )
        pair_idx = query_idx // len(rows)
        probe_idx = rows[query_idx % len(rows)]
        gap = probe.size[probe_idx] - target.size[match_idx]
        indicator = keys[probe.cell[probe_idx]] >> 32
        is_same_series = (np.diff(pair_idx, prepend=-1) == 0) & (
            np.diff(indicator, prepend=-1) == 0
        )
        is_stable_gap = is_same_series & (
            np.abs(np.diff(gap, prepend=0)) <= tolerance + _ROUNDING
        )
        agrees = np.abs(gap) <= np.where(is_stable_gap, max_gap, tolerance) + _ROUNDING
        shared, agreeing = (
            np.bincount(p, minlength=len(candidates))
            for p in (pair_idx, pair_idx[agrees])
        )
        result = np.stack(
            [
                np.full(len(candidates), probe.owner[rows[0]]),
                candidates,
                shared,
                agreeing,
            ]
        )
        return result[
            :,
            (shared > 0)
            & (agreeing - MISMATCH_PENALTY * (shared - agreeing) >= min_odds),
        ]

    rows_by_probe = np.split(
        np.arange(len(probes)), np.flatnonzero(np.diff(probe.owner)) + 1
    )
    probe_ids, target_ids, *counts = np.hstack(
        [count_agreement(rows) for rows in rows_by_probe]
    )
    return pa.table(
        [probe.names.take(probe_ids), target.names.take(target_ids), *counts],
        schema=COUNTS_SCHEMA,
    )


def _build_block(series: pa.Table, cells: np.ndarray) -> _SeriesBlock:
    names = series["name"].combine_chunks().dictionary_encode()
    values = series["value"].to_numpy()
    owner = names.indices.to_numpy().astype(np.int64)
    size = np.log(np.abs(values)) + _SIGN_OFFSET * (values < 0)
    order = np.lexsort((cells, owner))
    return _SeriesBlock(names.dictionary, owner[order], cells[order], size[order])


def _compute_deltas(block: _SeriesBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's previous cell and the change in log magnitude from that cell."""
    return np.roll(block.cell, 1), np.diff(block.size, prepend=0)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range IDs and the indices they cover."""
    range_ids = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stops - np.cumsum(stops - starts))[range_ids],
    )
