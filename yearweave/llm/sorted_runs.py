"""Front coding and longest common prefix (LCP) merging for sorted runs of strings.

The merge uses the LCP loser tree of Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting" (IPDPS 2020).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from yearweave.llm.blocks import disjoint_substrings, flatten_to_bytes

# (string, LCP length with the previous string, row number)
Entry = tuple[bytes, int, int]

_EXHAUSTED: Entry = (b"", -1, -1)


def common_prefix_lengths(strings: pa.Array) -> np.ndarray:
    """Return each short string's LCP length in bytes with the previous one, or 0 for the first."""
    data, bounds = flatten_to_bytes(strings)
    sizes = np.diff(bounds)
    width = sizes.max(initial=0) + 1
    rows = sliding_window_view(np.pad(data, (0, width)), width)[bounds[:-1]]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcps = np.zeros(len(sizes), np.int64)
    lcps[1:] = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
    return lcps


def front_encode(strings: pa.Array, lcps: np.ndarray) -> pa.Array:
    """Strip from each string the prefix it shares with the previous string."""
    data, bounds = flatten_to_bytes(strings)
    return disjoint_substrings(data, bounds[:-1] + lcps, bounds[1:])


def decode_run(
    suffixes: Iterable[bytes], lcps: Iterable[int], first_row: int
) -> Iterator[Entry]:
    """Decode a front-coded run into entries, numbering rows from `first_row`."""
    string = b""
    for row, (suffix, lcp) in enumerate(zip(suffixes, lcps, strict=True), first_row):
        string = string[:lcp] + suffix
        yield string, lcp, row


def merge_runs(runs: Sequence[Iterator[Entry]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs and return the row numbers in merged order along with their LCP array.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. When a
    path is replayed, each loser's LCP with the last output string is therefore known, as is the
    incoming string's from its front coding. Of two such strings, the one with the longer LCP is
    smaller. Bytes are compared only when the LCPs are equal, starting from that offset.
    """
    size = 1 << (len(runs) - 1).bit_length()
    runs = [*runs, *(iter(()) for _ in range(size - len(runs)))]

    # Each run starts with an empty sentinel string, so any initial arrangement is a valid tree.
    heads, rows = [b""] * size, [-1] * size
    leftmost = [0] * size + list(range(size))
    losers, loser_lcps = [0] * size, [0] * size
    for node in reversed(range(1, size)):
        leftmost[node], losers[node] = leftmost[2 * node], leftmost[2 * node + 1]

    order, lcps = [], []
    winner = winner_lcp = 0
    while winner_lcp >= 0:
        if rows[winner] >= 0:
            order.append(rows[winner])
            lcps.append(winner_lcp)
        heads[winner], winner_lcp, rows[winner] = next(runs[winner], _EXHAUSTED)
        node = size + winner
        while node := node >> 1:
            loser_lcp = loser_lcps[node]
            if loser_lcp < winner_lcp:
                continue
            if loser_lcp > winner_lcp:
                losers[node], winner = winner, losers[node]
                loser_lcps[node], winner_lcp = winner_lcp, loser_lcp
            elif winner_lcp >= 0:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                lcp = winner_lcp
                try:
                    while winner_head[lcp] == loser_head[lcp]:
                        lcp += 1
                    should_swap = loser_head[lcp] < winner_head[lcp]
                except IndexError:
                    should_swap = len(loser_head) < len(winner_head)
                loser_lcps[node] = lcp
                if should_swap:
                    losers[node], winner = winner, losers[node]
    return order, lcps
