"""Improved consistent weighted sampling (Ioffe, ICDM 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity.
"""

from functools import cached_property

import numpy as np

from yearweave.llm.blocks import combine_hashes

_TABLE_BITS = 13
_FEATURES_PER_BATCH = 1024


class WeightedMinHash:
    """Compute weighted MinHash signatures with `n_bands` LSH bands of `band_rows` samples each.

    The algorithm needs three random variates per feature and sample. They are precomputed in lookup
    tables, each indexed by different bits of the feature hash. Rare small values of the scale
    variate determine the samples of long texts, so it is the sum of two tables, which gives it
    millions of distinct values.
    """

    def __init__(self, n_bands: int, band_rows: int, seed: int = 0):
        self.n_bands = n_bands
        self.band_rows = band_rows
        self.seed = seed

    def samples(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sample's selected feature and its quantized, positive weight."""
        columns = np.arange(self.n_bands * self.band_rows)
        min_log_key = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        for start in range(0, len(hashes), _FEATURES_PER_BATCH):
            batch = slice(start, start + _FEATURES_PER_BATCH)
            rate, log_scale, offset = self._variates(hashes[batch])
            level = np.floor(
                np.log(weights[batch], dtype=np.float32)[:, None] / rate + offset
            )
            log_key = log_scale - rate * (level - offset + 1)
            min_index = log_key.argmin(axis=0)
            min_levels = level[min_index, columns].astype(np.int64).view(np.uint64)
            is_new_min = log_key[min_index, columns] < min_log_key
            signature[is_new_min] = combine_hashes(
                hashes[batch][min_index], min_levels
            )[is_new_min]
            min_log_key = np.minimum(min_log_key, log_key[min_index, columns])
        return signature

    def bands(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Two sets share a key if all samples in that band match."""
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for row in self.samples(hashes, weights).reshape(self.band_rows, self.n_bands):
            keys = combine_hashes(keys, row)
        return keys.view(np.int64)

    def _variates(self, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        indices = combine_hashes(hashes, hashes).view(np.uint16).reshape(-1, 4) >> (
            16 - _TABLE_BITS
        )
        rate, offset, *scale = (
            table.take(indices[:, i], axis=0) for i, table in enumerate(self._tables)
        )
        return rate, np.log(scale[0] + scale[1]), offset

    @cached_property
    def _tables(self) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng(self.seed)
        shape = (2**_TABLE_BITS, self.n_bands * self.band_rows)
        rate = rng.standard_gamma(2, shape, np.float32)
        offset = rng.random(shape, np.float32)
        return rate, offset, *rng.standard_exponential((2, *shape), np.float32)
