"""Select documents similar to a target corpus by importance resampling (Xie et al., NeurIPS 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its log-likelihood
ratio under the two models, and Gumbel top-k selection gives a weighted sample without replacement.
Logarithms are stored as fixed-point integers (thousandths), so sums are order-independent.

Texts are never shuffled. Arrow kernels tokenize and dictionary-encode each block of texts. An
n-gram is encoded as a (prefix code, next word code) pair, and only the distinct pairs are hashed.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.corpus import (
    Corpus,
    join_by_doc,
    repartition_if_small,
    stored,
    text_or_empty,
)
from yearweave.operators.ordering import with_row_number

BLOCK_BYTES = 2**20

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class FeatureConfig(NamedTuple):
    """Feature hashing settings: n-grams of up to `max_words` words, hashed by CRC-32 into `n_buckets`."""

    max_words: int = 3
    n_buckets: int = 10_000


class _NGrams(NamedTuple):
    """All n-grams of a single length in a block of texts."""

    counts: np.ndarray
    """Number of n-grams per text."""
    codes: np.ndarray
    """Index into `buckets` for each occurrence, concatenated in text order."""
    buckets: np.ndarray


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    features: FeatureConfig = FeatureConfig(),
    seed: int = 42,
) -> DataFrame:
    """Sample `percent` of the documents with at least `min_words` words, favouring those like `target`.

    The target only needs a `text` column. Words are runs of digits, letters and non-ASCII characters,
    with ASCII letters lowercased. Adds `n_features`, `weight`, `score` (the weight plus noise derived
    from the seed and document id) and `rank` (1-based for sampled documents, null otherwise). The
    sample size is rounded down, and score ties are broken by document order.

    A null or empty text has no features and weight 0. Duplicate rows are counted separately and get
    equal scores and consecutive ranks. A null id gets the same noise as an empty id. An empty target
    yields a uniform model.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    corpus = Corpus(docs)
    target_texts = repartition_if_small(target.select(text_or_empty().alias("text")))
    log_ratios = bucket_log_ratios(
        count_buckets(corpus.texts, features), count_buckets(target_texts, features)
    )

    with_noise = corpus.rows.select(
        "doc", text_or_empty().alias("text"), _gumbel_noise(seed).alias("noise")
    )
    schema = "doc long, noise long, n_words long, n_features long, weight long"
    weighted = repartition_if_small(with_noise).mapInArrow(
        partial(_compute_weights, features, log_ratios), schema
    )
    scored = stored(
        weighted.withColumn("score", F.col("weight") + F.col("noise")).drop("noise")
    )

    eligible = scored.filter(F.col("n_words") >= min_words).select("doc", "score")
    ranked = with_row_number(eligible, [F.desc("score"), "doc"]).drop("score")
    sampled = ranked.filter(F.col("position") <= percent * eligible.count() // 100)
    return corpus.restore(
        join_by_doc(join_by_doc(corpus.rows, scored), sampled, "left"),
        n_features="n_features",
        weight="weight",
        score="score",
        rank="position",
    )


def count_buckets(texts: DataFrame, features: FeatureConfig) -> np.ndarray:
    """Count the features in each hash bucket across all texts. Each task emits at most one row per bucket."""
    counts = texts.select("text").mapInArrow(
        partial(_count_partition_features, features), "bucket long, n long"
    )
    bucket_counts = stored(
        counts.groupBy("bucket").agg(F.sum("n").alias("n"))
    ).toArrow()
    totals = np.zeros(features.n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio in thousandths, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def _gumbel_noise(seed: int) -> Column:
    hash_input = F.concat_ws("", F.lit(f"{seed}:"), F.col("rest.doc_id").cast("string"))
    uniform = (
        F.conv(F.left(F.sha2(hash_input, 256), F.lit(8)), 16, 10).cast("long") + 0.5
    ) / 2**32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def _count_partition_features(
    features: FeatureConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(features.n_buckets, np.int64)
    for block in blocks.iter_text_blocks(batches, BLOCK_BYTES):
        for ngrams in _iter_ngrams(block["text"], features):
            totals += np.bincount(
                ngrams.buckets.take(ngrams.codes), minlength=len(totals)
            )
    yield pa.record_batch({"bucket": np.flatnonzero(totals), "n": totals[totals > 0]})


def _compute_weights(
    features: FeatureConfig, gains: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks.iter_text_blocks(batches, BLOCK_BYTES):
        counts, weight = [], 0
        for ngrams in _iter_ngrams(block["text"], features):
            prefix_sums = blocks.counts_to_offsets(
                gains.take(ngrams.buckets).take(ngrams.codes)
            )
            weight += np.diff(prefix_sums[blocks.counts_to_offsets(ngrams.counts)])
            counts.append(ngrams.counts)
        stats = {"n_words": counts[0], "n_features": sum(counts), "weight": weight}
        yield pa.record_batch({"doc": block["doc"], "noise": block["noise"]} | stats)


def _iter_ngrams(texts: pa.Array, features: FeatureConfig) -> Iterator[_NGrams]:
    """Yield the n-grams of each length, computing each CRC-32 incrementally from that of its prefix."""
    split_texts = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.large_binary()), _SEPARATORS
    )
    words = pc.list_flatten(split_texts)
    is_word = blocks.lengths(words) > 0
    text_indices = pc.list_parent_indices(split_texts).to_numpy()[is_word]
    n_words = np.bincount(text_indices, minlength=len(texts))
    n_following = np.cumsum(n_words)[text_indices] - np.arange(len(text_indices)) - 1

    encoded = words.filter(is_word).dictionary_encode()
    vocabulary = blocks.as_list(encoded.dictionary)
    spaced_words = np.array([b" " + word for word in vocabulary], object)
    codes = word_codes = encoded.indices.to_numpy().astype(np.int64)
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    yield _NGrams(n_words, codes, checksums % features.n_buckets)

    starts = np.arange(len(codes))
    for offset in range(1, features.max_words):
        can_extend = n_following[starts] >= offset
        starts = starts[can_extend]
        pairs = pa.array(
            (codes[can_extend] << 32) | word_codes[starts + offset]
        ).dictionary_encode()
        codes = pairs.indices.to_numpy().astype(np.int64)
        distinct_pairs = pairs.dictionary.to_numpy()
        suffixes = spaced_words[distinct_pairs.astype(np.uint32)]
        prefix_checksums = checksums[distinct_pairs >> 32]
        checksums = np.fromiter(
            map(zlib.crc32, suffixes.tolist(), prefix_checksums.tolist()), np.int64
        )
        yield _NGrams(
            np.maximum(n_words - offset, 0), codes, checksums % features.n_buckets
        )
