"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Exact duplicates are set aside, so later steps process each distinct text once.
2. Consistent weighted samples of each text's shingles are hashed into LSH bands.
3. Buckets with the same hub (their most representative member) are merged into a neighbourhood.
4. Candidate pairs in each neighbourhood are verified by weighted Jaccard similarity, in tiles of
   bounded size. A tile emits at most one edge per document and skips pairs known to be connected.
5. A large neighbourhood that does not merge into a single cluster is split by rare shingles.
6. The connected components of the resulting graph are the clusters.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.components import connected_components
from yearweave.llm.corpus import Corpus, index_array, join_by_doc, stored
from yearweave.llm.prefix_filter import (
    prefix_lengths,
    prefix_neighbourhoods,
    has_prefix_overlap,
)
from yearweave.llm.shingles import counted_blocks, weigh_shingles
from yearweave.llm.weighted_minhash import WeightedMinHash
from yearweave.operators.balance import lookup

# A tile holds one or two slices. A document's load is its shared shingle count plus a fixed overhead.
SLICE_LOAD, _DOC_LOAD = 400_000, 400

# Split neighbourhoods with more slices than this outside the hub's cluster. Only affects performance.
MAX_OUTER_SLICES = 4

# Prevents floating-point error from rejecting a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9

# `total` is the weight of all shingles, and `own` is the weight of those unique to the text. `hashes`
# and `weights` hold the shared shingles, rarest first.
_SKETCHES_SCHEMA = (
    "doc long, total double, own double, load long, hashes binary, weights binary, bands binary, "
    "n_short long, n_long long"
)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 25,
    band_rows: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents that are transitively connected by pairs of at least `threshold` similarity.

    Words are split on whitespace and lowercased. Document frequencies count each distinct text once,
    so adding exact duplicates does not change the clustering. Weights are relative to each text's
    typical shingle, so a near duplicate is detected in a large group just as it is in a pair. With
    the default bands, the false negative rate is 1 in 20,000 for a pair at the threshold and 1 in
    five billion for a pair at 0.9.

    Adds `class_id`, the `doc_id` of the cluster's first document, and `is_duplicate`, which is true
    for all other members, including duplicate rows. A text shorter than one shingle only matches
    texts with the same words. Null, empty and blank texts form a single cluster.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold -= _TOLERANCE
    corpus = Corpus(docs)
    exact_duplicates = _find_exact_duplicates(corpus.texts)
    shingle_blocks = counted_blocks(
        corpus.texts.join(exact_duplicates, "doc", "left_anti"), shingle_words
    )
    sketch_fn = partial(
        _compute_sketches,
        WeightedMinHash(n_bands, band_rows, seed),
        shingle_words,
        threshold,
    )
    sketches = stored(shingle_blocks.mapInArrow(sketch_fn, _SKETCHES_SCHEMA))

    members = _build_neighbourhoods(sketches, n_bands, threshold)
    clusters = connected_components(_verify(_hub_tiles(members), sketches, threshold))
    large_neighbourhoods = members.where("n_slices > 1").drop("n_slices")
    if not large_neighbourhoods.isEmpty():
        edges = _verify(
            _cross_tiles(large_neighbourhoods, clusters, sketches), sketches, threshold
        )
        clusters = connected_components(clusters.union(edges))

    exact_duplicates = lookup(
        exact_duplicates, clusters.toDF("parent", "root"), ["parent"]
    )
    clusters = clusters.union(
        exact_duplicates.select("doc", F.coalesce("root", "parent"))
    )
    is_duplicate = F.col("parent").isNotNull()
    return corpus.restore(
        join_by_doc(corpus.rows, corpus.with_id(clusters, "parent"), "left"),
        class_id=F.when(is_duplicate, F.col("parent_id")).otherwise(
            F.col("rest.doc_id")
        ),
        is_duplicate=is_duplicate,
    )


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return each `doc` that duplicates an earlier text, with the first occurrence as its `parent`."""
    digests = stored(texts.select("doc", F.unhex(F.sha2("text", 256)).alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("parent"), F.count("*").alias("n")
    )
    duplicates = lookup(
        digests, stored(groups.where("n > 1")), ["digest"], "inner", counts="n"
    )
    return stored(duplicates.where("doc != parent").select("doc", "parent"))


def _compute_sketches(
    sampler: WeightedMinHash,
    width: int,
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute LSH bands and shared shingles, skipping texts with too much unique weight to match any other."""

    def iter_sketches() -> Iterator[dict]:
        for doc, hashes, weights, frequencies in weigh_shingles(batches, width):
            (shared_indices,) = (frequencies > 1).nonzero()
            total_weight = weights.sum(dtype=float)
            shared_weight = weights[shared_indices].sum(dtype=float)
            if shared_weight >= threshold * total_weight:
                shared_indices = shared_indices[
                    np.argsort(frequencies[shared_indices], kind="stable")
                ]
                yield {
                    "doc": doc,
                    "total": total_weight,
                    "own": total_weight - shared_weight,
                    "load": len(shared_indices) + _DOC_LOAD,
                    "hashes": hashes[shared_indices].tobytes(),
                    "weights": weights[shared_indices].tobytes(),
                    "bands": sampler.bands(hashes, weights).tobytes(),
                    **prefix_lengths(weights[shared_indices], total_weight, threshold),
                }

    rows = iter_sketches()
    while chunk := list(islice(rows, 256)):
        yield pa.RecordBatch.from_pylist(chunk)


def _build_neighbourhoods(
    sketches: DataFrame, n_bands: int, threshold: float
) -> DataFrame:
    """Pair each `hub` with the candidate documents in its buckets, and add the neighbourhood's `n_slices`."""
    band_keys = F.transform(
        index_array(F.lit(n_bands)), lambda i: F.substring("bands", 8 * i + 1, 8)
    )
    banded = sketches.select(
        "doc", "total", "own", "load", F.explode(band_keys).alias("band")
    )
    buckets = banded.groupBy("band").agg(
        F.min(F.struct(F.col("own") / F.col("total"), "doc"))["doc"].alias("hub"),
        F.min("own").alias("least_own"),
        F.count("*").alias("n"),
    )
    members = lookup(
        banded, stored(buckets.where("n > 1")), ["band"], "inner", counts="n"
    )
    max_similarity = (F.col("total") - F.col("own")) / (
        F.col("total") + F.col("least_own")
    )
    members = members.where(max_similarity >= threshold).select("hub", "doc", "load")
    members = stored(members.distinct())
    sizes = members.groupBy("hub").agg(
        _slice_count("load").alias("n_slices"), F.count("*").alias("n")
    )
    return lookup(
        members, stored(sizes.where("n > 1")), ["hub"], "inner", counts="n"
    ).drop("n")


def _slice_count(load: str | Column) -> Column:
    return F.ceil(F.sum(load) / SLICE_LOAD)


def _hub_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood slice, replicating the hub into each."""
    member_slice = F.array(F.pmod(F.xxhash64("doc"), "n_slices"))
    slices = F.when(
        F.col("doc") == F.col("hub"), index_array(F.col("n_slices"))
    ).otherwise(member_slice)
    tiles = members.withColumn("slice", F.explode(slices))
    tile_id = F.xxhash64("hub", "slice").alias("tile")
    return tiles.select(tile_id, "doc", F.col("doc").alias("label"))


def _cross_tiles(
    members: DataFrame, clusters: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Build tiles for all pairs in large neighbourhoods that are not already both in the hub's cluster.

    Members outside the hub's cluster go in the first (outer) slices, each of which is paired with
    every other slice. A neighbourhood of true near duplicates has no outer slices and needs no tiles.
    Neighbourhoods with many outer slices, such as pages generated from one template, are regrouped
    by rare shingles if that reduces the total tile load.
    """
    labelled = lookup(
        members.join(clusters, "doc", "left"), clusters.toDF("hub", "root"), ["hub"]
    )
    label = F.coalesce("parent", "doc")
    is_outside = (label != F.coalesce("root", "hub")).alias("outside")
    sliced = _assign_slices(
        stored(labelled.select("hub", "doc", "load", label.alias("label"), is_outside))
    )

    is_oversized = F.col("n_outer") > MAX_OUTER_SLICES
    if not (oversized := sliced.where(is_oversized)).isEmpty():
        regrouped = _assign_slices(prefix_neighbourhoods(oversized, sketches))
        sliced = sliced.where(~is_oversized).union(
            min(oversized, regrouped, key=_tile_load)
        )

    paired_slices = F.array_remove(index_array(F.col("n_met")), F.col("slice"))
    tile_id = F.xxhash64(
        "hub", F.least("slice", "other"), F.greatest("slice", "other")
    ).alias("tile")
    return sliced.withColumn("other", F.explode(paired_slices)).select(
        tile_id, "doc", "label"
    )


def _assign_slices(members: DataFrame) -> DataFrame:
    """Assign each member a `slice`, to be paired with the first `n_met` slices of its neighbourhood.

    Neighbourhoods with no members outside the hub's cluster are dropped.
    """
    is_outside = F.col("outside")
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    sizes = members.groupBy("hub").agg(
        _slice_count(F.when(is_outside, F.col("load"))).alias("n_outer"),
        F.coalesce(_slice_count(F.when(~is_outside, F.col("load"))), F.lit(1)).alias(
            "n_inner"
        ),
    )
    doc_hash = F.xxhash64("doc")
    slice_id = F.when(is_outside, F.pmod(doc_hash, n_outer)).otherwise(
        n_outer + F.pmod(doc_hash, n_inner)
    )
    n_paired = F.when(is_outside, n_outer + n_inner).otherwise(n_outer)
    with_sizes = lookup(members, stored(sizes.where(n_outer > 0)), ["hub"], "inner")
    return with_sizes.withColumns({"slice": slice_id, "n_met": n_paired})


def _tile_load(sliced: DataFrame) -> float:
    return (
        sliced.select(F.sum(F.col("load").cast("double") * F.col("n_met"))).first()[0]
        or 0.0
    )


def _verify(tiles: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Verify each tile's candidate pairs and return edges between the cluster labels they connect."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(blocks.iter_rows(batches), itemgetter("tile")):
            yield _find_similar_pairs(list(rows), threshold)

    partitioned = tiles.join(sketches, "doc").repartition("tile")
    ordered = partitioned.sortWithinPartitions("tile", F.col("own") / F.col("total"))
    return ordered.mapInArrow(verify_partition, "doc long, parent long")


def _find_similar_pairs(rows: list[dict], threshold: float) -> pa.RecordBatch:
    """Compare each document with later ones that share a band and belong to a different cluster."""

    def concat_buffers(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(row[name] for row in rows), dtype)

    initial_labels, total_weight, unique_weight = (
        np.array([row[n] for row in rows]) for n in ("label", "total", "own")
    )
    sizes = np.array([len(row["hashes"]) // 8 for row in rows])
    offsets = blocks.counts_to_offsets(sizes)
    weights = concat_buffers("weights", np.float32)
    shingle_ids, distinct = pd.factorize(concat_buffers("hashes", np.int64))
    bands = concat_buffers("bands", np.int64).reshape(len(rows), -1)
    prefix_sizes = (np.array([row[n] for row in rows]) for n in ("n_short", "n_long"))
    is_candidate = has_prefix_overlap(shingle_ids, offsets[:-1], *prefix_sizes)

    def filter_by_jaccard(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap
            >= threshold * (total_weight[i] + total_weight[candidates] - overlap)
        ]

    labels = initial_labels.copy()
    shared_weight = total_weight - unique_weight
    dense = np.zeros(len(distinct), np.float32)
    for i in np.flatnonzero(is_candidate)[:-1]:
        candidates = i + np.flatnonzero(is_candidate[i:] & (labels[i:] != labels[i]))
        candidates = filter_by_jaccard(
            np.minimum(shared_weight[candidates], shared_weight[i]), i, candidates
        )
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not candidates.size:
            continue
        doc_idx = slice(*offsets[i : i + 2])
        candidate_idx = blocks.concat_ranges(offsets[candidates], sizes[candidates])
        dense[shingle_ids[doc_idx]] = weights[doc_idx]
        min_weights = np.minimum(
            dense[shingle_ids[candidate_idx]], weights[candidate_idx]
        )
        dense[shingle_ids[doc_idx]] = 0
        overlap = np.add.reduceat(
            min_weights, blocks.counts_to_offsets(sizes[candidates])[:-1], dtype=float
        )
        merged_labels = np.append(
            labels[filter_by_jaccard(overlap, i, candidates)], labels[i]
        )
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.record_batch({"doc": initial_labels, "parent": labels}).filter(
        initial_labels != labels
    )
