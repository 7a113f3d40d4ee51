"""Select a sparse set of suffixes that covers every fixed-length window.

Each window is represented by its anchor (minimizer): the position of its n-gram with the smallest
hash. The anchor depends only on the window's bytes, so equal windows have their anchors at the same
offset, and about 40 adjacent 100-byte windows share one. A suffix batch has one row per anchor:

    suffix    the bytes from the anchor to the end of its last window
    context   the bytes from the start of its first window up to the anchor
    route     the shuffle key: the hash of the n-gram at the anchor
    doc, at   the anchor's document and byte offset
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from yearweave.llm import blocks
from yearweave.llm.sorted_runs import common_prefix_lengths

# Anchors are computed in chunks that fit in the CPU cache.
_CHUNK_WINDOWS = 2**16

# The low bits of a packed hash store its position in the chunk.
_POSITION_MASK = np.uint64(2**18 - 1)

MAX_WINDOW = 2**12


def find_anchors(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk, the anchors' hashes, positions, and first and last window starts."""
    ngram_size = max(1, window // 5)
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        hashes = blocks.window_hashes(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window - 1], ngram_size
        )
        packed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_hashes, window - ngram_size + 1)
        chunk_end = chunk_start + len(minimizers)

        # Split windows that cross a text boundary into separate runs, then drop those runs.
        text_bounds = bounds[
            slice(*np.searchsorted(bounds, [chunk_start, chunk_end + window]))
        ]
        edges = np.concatenate(
            [
                blocks.run_starts(minimizers) + chunk_start,
                text_bounds,
                text_bounds - window + 1,
                [chunk_end],
            ]
        )
        edges = np.unique(np.clip(edges, chunk_start, chunk_end))
        first, last = edges[:-1], edges[1:] - 1
        is_within_text = (
            first + window
            <= bounds[blocks.positions_to_text_indexes(bounds, first) + 1]
        )
        first = first[is_within_text]
        last = last[is_within_text]
        positions = (minimizers[first - chunk_start] & _POSITION_MASK).astype(np.int64)
        yield hashes[positions].view(np.int64), positions + chunk_start, first, last


def anchored_suffixes(texts: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the suffix at every anchor in the `text` column, in batches of bounded size."""
    data, bounds = blocks.flatten_to_bytes(texts["text"])
    docs = texts["doc"].to_numpy()
    for shuffle_keys, positions, first, last in find_anchors(data, bounds, window):
        if len(positions):
            base = first[0]
            text_indexes = blocks.positions_to_text_indexes(bounds, positions)
            chunk = data[base : last[-1] + window]
            yield pa.record_batch(
                {
                    "suffix": blocks.substrings(
                        chunk, positions - base, last + window - base
                    ),
                    "context": blocks.substrings(chunk, first - base, positions - base),
                    "route": shuffle_keys,
                    "doc": docs[text_indexes],
                    "at": positions - bounds[text_indexes],
                }
            )


def dense_suffixes(sparse: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Expand sparse suffixes to one suffix per window, keyed by the hash of the whole window."""
    empty_bytes = pa.scalar(b"", pa.large_binary())
    joined = pc.binary_join_element_wise(
        sparse["context"], sparse["suffix"], empty_bytes
    )
    data, bounds = blocks.flatten_to_bytes(joined)
    n_windows = np.diff(bounds) - window + 1
    starts = blocks.concat_ranges(bounds[:-1], n_windows)
    windows = blocks.substrings(data, starts, starts + window)
    first_positions = sparse["at"].to_numpy() - blocks.lengths(sparse["context"])
    return pa.record_batch(
        {
            "suffix": windows,
            "context": pa.repeat(empty_bytes, len(starts)),
            "route": blocks.hash_strings(windows).view(np.int64),
            "doc": np.repeat(sparse["doc"].to_numpy(), n_windows),
            "at": blocks.concat_ranges(first_positions, n_windows),
        }
    )


def find_repeats(
    suffixes: pa.RecordBatch, lcp: np.ndarray, window: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans of windows that also occur earlier, and the count of such windows per suffix.

    `suffixes` must be sorted, with their longest common prefix lengths in `lcp`. Two windows that
    start `offset` bytes before their anchors are equal if the suffixes share `window - offset`
    bytes and the reversed contexts share `offset` bytes. Both conditions define contiguous runs in
    a sort order, so no pairwise comparison is needed.
    """
    docs = suffixes["doc"].to_numpy()
    positions = suffixes["at"].to_numpy()
    max_offset = blocks.lengths(suffixes["context"])
    min_offset = window - np.maximum(lcp, np.append(lcp[1:], 0))
    candidates = np.flatnonzero(min_offset <= max_offset)
    n_duplicates = np.zeros(len(lcp), np.int64)
    if not len(candidates):
        return blocks.merge_spans(candidates, candidates, candidates), n_duplicates

    suffix_lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    reversed_contexts = pc.binary_reverse(suffixes["context"].take(candidates))
    context_order = pc.sort_indices(reversed_contexts).to_numpy()
    context_lcp = common_prefix_lengths(reversed_contexts.take(context_order))

    suffix_rank = np.lexsort((positions[candidates], docs[candidates]))
    context_rank = np.argsort(context_order)[suffix_rank]
    candidates = candidates[suffix_rank]
    min_offset = min_offset[candidates]
    max_offset = max_offset[candidates]
    min_match_offset = np.full(len(lcp), window)
    max_match_offset = np.zeros(len(lcp), np.int64)
    for offset in range(min_offset.min(), max_offset.max() + 1):
        active = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        suffix_class = np.cumsum(suffix_lcp < window - offset)[suffix_rank[active]]
        context_class = np.cumsum(context_lcp < offset)[context_rank[active]]
        duplicates = candidates[
            active[pd.Index((suffix_class << 32) + context_class).duplicated()]
        ]
        n_duplicates[duplicates] += 1
        min_match_offset[duplicates] = np.minimum(min_match_offset[duplicates], offset)
        max_match_offset[duplicates] = offset

    matched = np.flatnonzero(n_duplicates)
    spans = blocks.merge_spans(
        docs[matched],
        positions[matched] - max_match_offset[matched],
        positions[matched] - min_match_offset[matched] + window,
    )
    return spans, n_duplicates


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
