"""Vectorized array helpers for tasks that process a block of texts at a time."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from yearweave.llm.corpus import WHITESPACE

# 2**64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# The smallest values whose varint encoding (7 bits per byte) needs 2, 3, ... 10 bytes.
_VARINT_LIMITS = np.array([128**n_bytes for n_bytes in range(1, 10)], np.uint64)


class Words(NamedTuple):
    """The dictionary-encoded words of a block of texts, flattened into one sequence."""

    codes: np.ndarray
    """Each word's index in `vocabulary`."""
    vocabulary: pa.Array
    bounds: np.ndarray
    """Word offsets: text i spans `bounds[i]` (inclusive) to `bounds[i + 1]` (exclusive)."""

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per vocabulary entry. Hashes are stable across blocks."""
        return hash_strings(self.vocabulary)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by a space, and their byte offsets."""
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        spaced_vocabulary = pc.binary_join_element_wise(self.vocabulary, empty, space)
        return flatten_to_bytes(spaced_vocabulary.take(self.codes))

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return one string per word range, with a space after each word."""
        data, offsets = self.spaced()
        return substrings(data, offsets[starts], offsets[stops])


class WordCache:
    """Cache results for the first `capacity` distinct words, which tend to include frequent ones.

    Words and results are stored in Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(
        self, compute: Callable[[str], object], kind: pa.DataType, capacity: int = 2**20
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], kind)

    def results(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing cache misses. `words` must be distinct."""
        input_indexes = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        result_indexes = np.full(len(words) + 1, -1)
        result_indexes[input_indexes] = np.arange(len(input_indexes))
        misses = np.flatnonzero(result_indexes[:-1] < 0)
        result_indexes[misses] = len(input_indexes) + np.arange(len(misses))

        new_words = words.take(misses)
        computed = map(self._compute, as_list(new_words.cast(pa.large_string())))
        results = pa.concat_arrays(
            [self._results, pa.array(computed, self._results.type)]
        )
        if len(self._words) < self._capacity:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indexes[:-1])


def iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches unchanged, releasing unused Arrow pool memory to the OS after each one."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `block_bytes` of `text`."""
    for batch in iter_releasing_memory(batches):
        sizes = lengths(batch["text"])
        block_starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes)
        for start, stop in pairwise([*block_starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because rows may be large."""
    for batch in iter_releasing_memory(batches):
        yield from (row.as_py() for row in batch.to_struct_array())


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> Words:
    """Tokenize texts on the ASCII characters in `separators` (regex character class syntax)."""
    data, bounds = flatten_to_bytes(texts)
    is_word = np.ones(256, np.uint8)
    is_word[
        [
            ord(char)
            for char in re.findall(f"[{separators}]", bytes(range(128)).decode())
        ]
    ] = 0
    in_word = np.frombuffer(data.tobytes().translate(is_word.tobytes()), bool)

    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    stops = np.flatnonzero(in_word > continues_word[1:]) + 1
    return encode_words(data, starts, stops, bounds)


def encode_words(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray
) -> Words:
    """Dictionary-encode the words at sorted byte ranges. `bounds` holds the texts' byte offsets."""
    encoded = disjoint_substrings(data, starts, stops).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), encoded.dictionary, np.searchsorted(starts, bounds)
    )


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths(strings: pa.Array) -> np.ndarray:
    """Return the length of each string in bytes."""
    return pc.binary_length(strings).to_numpy().astype(np.int64)


def as_list(strings: pa.Array) -> list:
    """Convert strings to a Python list. Several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def substrings(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Extract byte ranges as strings. The ranges may overlap."""
    raw = data.tobytes()
    slices = [
        raw[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    ]
    return pa.array(slices, pa.large_binary())


def disjoint_substrings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Extract byte ranges as strings. The ranges must be sorted and must not overlap."""
    offsets = np.zeros(2 * len(starts) + 1, np.int64)
    offsets[1::2], offsets[2::2] = starts, stops
    return strings_from_offsets(data, offsets).take(np.arange(1, 2 * len(starts), 2))


def strings_from_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy array of the strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(strings)), np.uint64, len(strings)
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` values, by prefix doubling."""
    hashes, span = values.astype(np.uint64), 1
    while span < width:
        step = min(span, width - span)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, span, 2**64))
            + hashes[step:]
        )
        span += step
    return hashes * np.uint64(_HASH_MULTIPLIER)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of unsigned values into one well-mixed 64-bit hash."""
    mixed = first * np.uint64(_HASH_MULTIPLIER) + second
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(_HASH_MULTIPLIER)
    return mixed ^ (mixed >> np.uint64(29))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the counts, with a leading 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def positions_to_text_indexes(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(bounds, positions, "right") - 1


def merge_spans(
    docs: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans per document. Returns `doc`, `start` and `stop`."""
    ids, ranks = np.unique(docs, return_inverse=True)
    opens = np.sort((ranks << 32) + starts)
    closes = np.sort((ranks << 32) + stops)
    is_gap = np.ones(len(opens) + 1, bool)
    is_gap[1:-1] = opens[1:] > closes[:-1]
    opens = opens[is_gap[:-1]]
    closes = closes[is_gap[1:]]
    return pa.record_batch(
        {
            "doc": ids[opens >> 32],
            "start": opens.astype(np.int32),
            "stop": closes.astype(np.int32),
        }
    )


def pack_integers(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns with byte shuffling and zstd compression."""
    matrix = np.stack([column.astype(np.int64) for column in columns])
    planes = matrix.view(np.uint8).reshape(*matrix.shape, 8).transpose(0, 2, 1)
    return zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes, n_columns: int) -> np.ndarray:
    """Decode the output of `pack_integers` into a matrix with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes = planes.reshape(n_columns, 8, len(planes) // (8 * n_columns))
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[..., 0]


def pack_groups(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each group of integers delimited by `bounds` into one binary string.

    Unlike `pack_integers`, this has no per-string overhead, so it also suits many small groups.
    """
    values = values.astype(np.uint64)
    sizes = 1 + np.searchsorted(_VARINT_LIMITS, values, "right")
    offsets = counts_to_offsets(sizes)
    width = sizes.max(initial=0)
    digits = np.empty((len(values), width), np.uint8)
    for byte_index in range(width):
        digits[:, byte_index] = values >> np.uint64(7 * byte_index)
    data = digits[np.arange(width) < sizes[:, None]] | 0x80
    data[offsets[1:] - 1] &= 0x7F
    return strings_from_offsets(data, offsets[bounds]).cast(pa.binary())


def unpack_groups(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_groups` into signed integer values and group bounds."""
    data, byte_bounds = flatten_to_bytes(strings)
    offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    starts = offsets[:-1]
    sizes = np.diff(offsets).astype(np.uint8)
    values = np.zeros(len(starts), np.int64)
    for byte_index in reversed(range(sizes.max(initial=0))):
        values <<= 7
        values |= (data[byte_index:].take(starts, mode="clip") & 0x7F) * (
            sizes > byte_index
        )
    return values, np.searchsorted(starts, byte_bounds)
