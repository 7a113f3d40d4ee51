"""Detect benchmark contamination in a training corpus using suffix arrays of its documents.

Each task splits its documents into shards, builds a suffix array over each shard's words and
binary-searches it for every suffix of every benchmark item. The corpus is never shuffled. Words are
runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.

Benchmark suffixes are grouped by a prefix of their first few words. Groups whose prefix does not
occur in a shard are skipped, so the cost per shard is roughly independent of the benchmark size.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.corpus import (
    repartition_if_small,
    pack_columns,
    stored,
    text_or_empty,
    unpack_columns,
)
from yearweave.llm.suffix_array import SuffixArray
from yearweave.operators.balance import lookup

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

SHARD_BYTES = 2 * 2**20

# Larger benchmarks are broadcast in chunks of about this size, with one corpus scan per chunk.
BENCHMARK_PART_BYTES = 8 * 2**20

_PREFIX_WORDS = 6

_HITS_SCHEMA = "struct<n_words: long, hit_words: array<int>, items: array<string>>"
_ARRAY_FIELDS = ("hit_words", "items")
_MATCHES_SCHEMA = (
    "item_id string, item_offset long, length long, doc_id long, doc_offset long"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_percent: int = 5
) -> DataFrame:
    """Flag the document words covered by a benchmark n-gram of `window` words.

    The benchmark has `item_id` and `text`. An item shorter than `window` is a single n-gram, and an
    item with no words matches nothing. Adds `n_words`, `n_hit`, `hit_words` (0-based positions),
    `items` (the matching ids as sorted strings) and `contaminated`, which is true if there is at
    least one hit and hits cover at least `min_hit_percent` percent of the words.

    A null or empty text has no words and is not contaminated. Duplicate item ids are listed once.
    An item with a null id produces hits but is not listed. An empty benchmark flags nothing. Each
    row is evaluated independently.
    """
    rows, chunks = repartition_if_small(
        pack_columns(docs)
    ), _broadcast_benchmark_chunks(benchmark)
    with_hits = rows.withColumn("found", _find_hits(next(chunks), window))
    hit_cols = {name: F.col("found")[name] for name in _ARRAY_FIELDS}
    if extra_hits := [_materialize_hits(rows, items, window) for items in chunks]:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name) for name in _ARRAY_FIELDS
        )
        hits = stored(
            reduce(DataFrame.union, extra_hits).groupBy("digest").agg(*agg_exprs)
        )
        with_hits = lookup(
            with_hits.withColumn("digest", _text_digest()), hits, ["digest"]
        )
        hit_cols = {
            name: F.concat(hit_cols[name], F.coalesce(name, F.array()))
            for name in _ARRAY_FIELDS
        }
    rows = with_hits.withColumns(
        {name: F.array_distinct(hit_cols[name]) for name in _ARRAY_FIELDS}
    )
    n_hit = F.size("hit_words").cast("long")
    return unpack_columns(
        rows,
        docs.columns,
        n_words=F.col("found.n_words"),
        n_hit=n_hit,
        hit_words=F.sort_array("hit_words"),
        items=F.sort_array(F.array_compact("items")),
        contaminated=(n_hit > 0)
        & (100 * n_hit >= min_hit_percent * F.col("found.n_words")),
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 8
) -> DataFrame:
    """Find each benchmark suffix's longest exact prefix match in the corpus, with one location.

    Returns `item_id`, `item_offset`, `length`, `doc_id` and `doc_offset` for matches of at least
    `min_words`. Offsets and lengths are measured in words.
    """

    def search(
        items: Broadcast, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        suffix_index = _BenchmarkSuffixIndex(items.value, min_words)
        for shard in blocks.iter_text_blocks(batches, SHARD_BYTES):
            yield _ShardSearch(shard["text"], suffix_index).matches(
                shard["doc_id"], min_words
            )

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    search_fns = (
        partial(search, items) for items in _broadcast_benchmark_chunks(benchmark)
    )
    matches = reduce(
        DataFrame.union, (texts.mapInArrow(fn, _MATCHES_SCHEMA) for fn in search_fns)
    )
    best_match = F.max(F.struct("length", "doc_id", "doc_offset")).alias("best")
    suffix_key = ("item_id", "item_offset")
    return matches.groupBy(*suffix_key).agg(best_match).select(*suffix_key, "best.*")


def _broadcast_benchmark_chunks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Compute the benchmark's total size, then broadcast its items in chunks of bounded size."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.where(F.col("text") != "").distinct()
    n_bytes = items.select(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")))
    ).first()[0]
    n_chunks = (n_bytes or 0) // BENCHMARK_PART_BYTES + 1
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))
    for chunk in range(n_chunks):
        yield items.sparkSession.sparkContext.broadcast(
            items.where(chunk_id == chunk).toArrow()
        )


def _find_hits(items: Broadcast, window: int) -> Column:
    """Return a column with the result of `_ShardSearch.hits` for each row's text."""

    @F.arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        suffix_index = _BenchmarkSuffixIndex(items.value, window)
        for texts in batches:
            shards = blocks.iter_text_blocks(
                [pa.record_batch({"text": texts})], SHARD_BYTES
            )
            yield pa.concat_arrays(
                [_ShardSearch(s["text"], suffix_index).hits(window) for s in shards]
            )

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return search.asNondeterministic()(text_or_empty())


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _materialize_hits(rows: DataFrame, items: Broadcast, window: int) -> DataFrame:
    """Materialize one benchmark chunk's hits by text `digest`, then destroy its broadcast."""
    results = rows.select(
        _text_digest(), _find_hits(items, window).alias("found")
    ).select("digest", "found.*")
    hits = stored(
        results.where(F.size("hit_words") > 0)
        .select("digest", *_ARRAY_FIELDS)
        .distinct()
    )
    items.destroy()
    return hits


def _split_lowercase_words(texts: pa.Array) -> blocks.Words:
    return blocks.split_words(pc.ascii_lower(texts), _SEPARATORS)


class _BenchmarkSuffixIndex:
    """Prefix-hash index of the suffixes that have at least `min_words` or span a whole item."""

    def __init__(self, items: pa.Table, min_words: int):
        self.item_ids, texts = (column.combine_chunks() for column in items.columns)
        self.words = _split_lowercase_words(texts)
        self._width = max(min(min_words, _PREFIX_WORDS), 1)
        item_starts = self.words.bounds[:-1]
        sizes = np.diff(self.words.bounds)
        self._shorter = item_starts[(sizes > 0) & (sizes < self._width)]
        counts = np.where(
            sizes < self._width, 0, np.clip(sizes - min_words + 1, 1, sizes)
        )
        self._starts = blocks.concat_ranges(item_starts, counts)
        self._group, prefix_hashes = pd.factorize(
            self._hash_openings(self.words)[self._starts]
        )
        self._openings = pd.Index(prefix_hashes)

    def starts_for(self, shard: blocks.Words) -> np.ndarray:
        """Return the start positions of the candidate suffixes that may match in the shard."""
        in_shard = np.zeros(len(self._openings) + 1, bool)
        in_shard[self._openings.get_indexer(self._hash_openings(shard))] = True
        return np.append(self._shorter, self._starts[in_shard[self._group]])

    def _hash_openings(self, words: blocks.Words) -> np.ndarray:
        return blocks.window_hashes(words.hashes()[words.codes], self._width)


class _ShardSearch:
    """Find the longest match of every benchmark suffix in one shard of documents."""

    def __init__(self, texts: pa.Array, suffix_index: _BenchmarkSuffixIndex):
        words = _split_lowercase_words(texts)
        items = suffix_index.words
        self.item_ids = suffix_index.item_ids
        self.item_bounds = items.bounds

        # End each document with a unique sentinel token so matches cannot span documents.
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.index = SuffixArray(np.insert(words.codes, words.bounds[1:], sentinels))
        self.bounds = words.bounds + np.arange(len(texts) + 1)

        shard_codes = (
            pc.index_in(items.vocabulary, words.vocabulary).fill_null(-1).to_numpy()
        )
        self.query = shard_codes[items.codes]
        self.starts = suffix_index.starts_for(words)
        self.item = blocks.positions_to_text_indexes(items.bounds, self.starts)
        suffix_lengths = items.bounds[self.item + 1] - self.starts
        self.lengths, self.places = self.index.longest_matches(
            self.query, self.starts, suffix_lengths
        )

    def matches(self, doc_ids: pa.Array, min_words: int) -> pa.RecordBatch:
        """Return the matches of at least `min_words`, with their item and document offsets."""
        is_long_enough = self.lengths >= min_words
        item_indexes = self.item[is_long_enough]
        positions = self.places[is_long_enough]
        doc_indexes = blocks.positions_to_text_indexes(self.bounds, positions)
        return pa.record_batch(
            {
                "item_id": self.item_ids.take(item_indexes),
                "item_offset": self.starts[is_long_enough]
                - self.item_bounds[item_indexes],
                "length": self.lengths[is_long_enough],
                "doc_id": doc_ids.take(doc_indexes),
                "doc_offset": positions - self.bounds[doc_indexes],
            }
        )

    def hits(self, window: int) -> pa.StructArray:
        """Return, per document, the word positions covered by matching n-grams and their items."""
        widths = np.minimum(np.diff(self.item_bounds), window)[self.item]
        is_match = self.lengths >= widths
        start, stop = self.index.occurrences(
            self.query, self.starts[is_match], widths[is_match]
        )

        # Identical n-grams share a suffix array range, so deduplicate ranges before expanding them.
        ranges = np.stack([start, stop - start, widths[is_match]])
        (start, counts, widths), pattern_ids = np.unique(
            ranges, axis=1, return_inverse=True
        )
        positions = self.index.order[blocks.concat_ranges(start, counts)]
        position_patterns = np.repeat(np.arange(len(counts)), counts)
        n_tokens = self.bounds[-1]
        coverage_deltas = np.bincount(positions, minlength=n_tokens)
        coverage_deltas -= np.bincount(
            positions + widths[position_patterns], minlength=n_tokens
        )
        hit_positions = np.flatnonzero(np.cumsum(coverage_deltas))
        hit_docs = blocks.positions_to_text_indexes(self.bounds, hit_positions)

        doc_patterns = pd.DataFrame(
            {
                "pattern": position_patterns,
                "owner": blocks.positions_to_text_indexes(self.bounds, positions),
            }
        )
        item_patterns = pd.DataFrame(
            {"pattern": pattern_ids.ravel(), "item": self.item[is_match]}
        )
        pairs = doc_patterns.drop_duplicates().merge(item_patterns.drop_duplicates())
        pairs = pairs[["owner", "item"]].drop_duplicates().sort_values("owner")
        fields = {
            "n_words": np.diff(self.bounds) - 1,
            "hit_words": self._lists(
                hit_docs, pa.array(hit_positions - self.bounds[hit_docs], "int32")
            ),
            "items": self._lists(
                pairs["owner"], self.item_ids.take(pairs["item"].to_numpy())
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _lists(self, sorted_doc_indexes: np.ndarray, values: pa.Array) -> pa.Array:
        offsets = np.searchsorted(sorted_doc_indexes, np.arange(len(self.bounds)))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
