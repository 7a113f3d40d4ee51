"""A word-level suffix array for one shard of documents, with vectorized pattern search."""

import numpy as np

from yearweave.llm.blocks import run_starts

# Maximum number of words compared in one array operation.
_COMPARISON_BATCH_SIZE = 2**21


class SuffixArray:
    """A suffix array over non-negative tokens. The last token must be a unique sentinel."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_suffixes(tokens.astype(np.int64))

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each pattern's longest matching prefix.

        Pattern `i` is `query[starts[i] : starts[i] + max_lengths[i]]`.
        """
        index, left_lcp, right_lcp = self._search(
            query, starts, max_lengths, past_equal=False
        )
        best_index = np.clip(
            np.where(left_lcp > right_lcp, index - 1, index), 0, len(self.order) - 1
        )
        return np.maximum(left_lcp, right_lcp), self.order[best_index]

    def occurrences(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each pattern, the range of `order` whose suffixes start with it."""
        lower, upper = (
            self._search(query, starts, lengths, past_equal)[0]
            for past_equal in (False, True)
        )
        return lower, upper

    def _search(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary search for each pattern's insertion point.

        Also returns the longest common prefix (LCP) lengths with the suffixes on either side.
        """
        low, left_lcp, right_lcp = np.zeros((3, len(starts)), np.int64)
        high = np.full(len(starts), len(self.order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            position = self.order[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._extend(
                position,
                query,
                start,
                np.minimum(left_lcp[active], right_lcp[active]),
                length,
            )
            is_smaller = self.tokens[position + lcp] < query.take(
                start + lcp, mode="clip"
            )
            go_right = np.where(lcp == length, past_equal, is_smaller)
            right_rows = active[go_right]
            left_rows = active[~go_right]
            low[right_rows], left_lcp[right_rows] = middle[go_right] + 1, lcp[go_right]
            high[left_rows], right_lcp[left_rows] = middle[~go_right], lcp[~go_right]
        return low, left_lcp, right_lcp

    def _extend(self, position, query, start, lcp, max_length) -> np.ndarray:
        """Extend known common prefixes to the first mismatch or `max_length`, in growing steps."""
        active, width = np.arange(len(position)), 1
        while active.size:
            offsets = lcp[active, None] + np.arange(width)
            suffix_tokens = self.tokens.take(
                position[active, None] + offsets, mode="clip"
            )
            is_equal = suffix_tokens == query.take(
                start[active, None] + offsets, mode="clip"
            )
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
            active = active[all_equal & (lcp[active] < max_length[active])]
            width = max(1, min(4 * width, _COMPARISON_BATCH_SIZE // (active.size + 1)))
        return np.minimum(lcp, max_length)


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, starting from bit-packed tokens and re-sorting only ties."""
    size = len(tokens)
    bits_per_token = max(1, int(tokens.max()).bit_length())
    prefix_length = 63 // bits_per_token
    padded = np.pad(tokens, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = (keys << bits_per_token) | padded[offset : offset + size]

    order = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size, np.int64)
    while tied.size:
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        group_starts = run_starts(keys[key_order])
        group_sizes = np.diff(group_starts, append=tied.size)
        rank[suffixes] = np.repeat(tied[group_starts], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order
