"""Blocked Bloom filters of hashed keys, one per `bucket`, stored as a table with a row per block.

A key sets two bits in each of the sixteen 64-bit words of one block, so it touches a single row in
both building and probing. Filters of equal size merge by bitwise OR, so tasks build partial filters
and no filter has to fit in memory, whatever its size. Probing is a join.

A part can be pruned only if all of its many probes miss. Filters therefore use a generous 48 bits
per key, which keeps the false positive rate below one in a million.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import lookup
from yearweave.workspace import materialize

BITS_PER_KEY = 48

_WORD_COLUMNS = [f"word_{index}" for index in range(16)]
_BLOCK_KEYS = ["bucket", "n_blocks", "block"]


def build_bloom_filters(hashes: DataFrame) -> DataFrame:
    """Build a filter per `bucket` from `key_hash`, as `n_blocks` and the words of each `block`.

    Sizes are rounded up to powers of two, so filters from many loads have few distinct sizes.
    """
    min_blocks = (
        F.approx_count_distinct("key_hash") * BITS_PER_KEY / (64 * len(_WORD_COLUMNS))
        + 1
    )
    n_blocks = F.pow(2, F.ceil(F.log2(min_blocks))).cast("long").alias("n_blocks")
    filter_sizes = materialize(hashes.groupBy("bucket").agg(n_blocks))
    word_aggs = (F.bit_or(_bit_mask(word)).alias(word) for word in _WORD_COLUMNS)
    return _assign_blocks(hashes, filter_sizes).groupBy(*_BLOCK_KEYS).agg(*word_aggs)


def probe_bloom_filters(filters: DataFrame, hashes: DataFrame, label: str) -> DataFrame:
    """Return each `bucket` and `key_hash` with the `label` of every filter that may contain it."""
    filter_sizes = materialize(filters.select("bucket", "n_blocks").distinct())
    missing_bits = (
        _bit_mask(word).bitwiseAND(F.bitwise_not(word)) for word in _WORD_COLUMNS
    )
    probed = _assign_blocks(hashes, filter_sizes).join(filters, _BLOCK_KEYS)
    return probed.filter(reduce(Column.bitwiseOR, missing_bits) == 0).select(
        label, "bucket", "key_hash"
    )


def _assign_blocks(hashes: DataFrame, filter_sizes: DataFrame) -> DataFrame:
    with_sizes = lookup(hashes, filter_sizes, ["bucket"], "inner")
    return with_sizes.withColumn("block", F.pmod("key_hash", "n_blocks"))


def _bit_mask(word: str) -> Column:
    """Return the mask of bits that a key sets in one word of its block."""
    hash_expr = f"xxhash64(key_hash, {_WORD_COLUMNS.index(word)})"
    return F.expr(
        f"shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(({hash_expr} >> 6) & 63))"
    )
