"""Exact k-nearest-neighbour search for low-dimensional vectors, without comparing all pairs.

A k-d tree partitions the space into leaves (`box`) of roughly equal size. The first pass searches
each vector's own leaf to bound its search radius. The second pass routes the vector only to the
leaves within that radius. Sampling only determines the splits; it has no effect on the result.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import lookup, top_n_per_key
from yearweave.workspace import materialize

BLOCK_ROWS = 512

# Caps the size of the sample and the tree, which ships with every task. Larger leaves are sharded.
MAX_DEPTH = 15

_SAMPLES_PER_LEAF = 16
_ROUNDING_TOLERANCE = 1e-9

# Sentinel radius that routes a vector to its own leaf only.
_STAY = -1.0


def find_nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find the `k` nearest neighbours of each `name` by `vector`: `place`, `peer` and `distance`.

    Ties are broken by ascending name. Identical vectors are deduplicated before the search.
    """
    points = materialize(points.select("name", "vector"))
    # Fetch one extra neighbour, since the results include the self-match that is dropped at the end.
    wanted = k + 1
    sites = materialize(
        top_n_per_key(points, ["vector"], ["name"], wanted)
        .groupBy("vector")
        .agg(F.min("name").alias("site"), F.collect_list("name").alias("names"))
    )
    site_pairs = _find_nearest_sites(sites.select("site", "vector"), wanted)
    peers = sites.select(
        F.col("site").alias("near_site"), F.explode("names").alias("peer")
    )
    nearest_peers = top_n_per_key(
        site_pairs.join(peers, "near_site"), ["site"], ["distance", "peer"], wanted
    )
    peers_by_vector = nearest_peers.join(sites, "site").select(
        "vector", "peer", "distance"
    )
    neighbours = lookup(points, peers_by_vector, ["vector"], "inner").where(
        F.col("name") != F.col("peer")
    )
    ranked = top_n_per_key(neighbours, ["name"], ["distance", "peer"], k)
    return ranked.select("name", "place", "peer", "distance")


def _find_nearest_sites(sites: DataFrame, wanted: int) -> DataFrame:
    """Return `site`, `near_site` and `distance` for at least each site's `wanted` nearest sites."""
    site_count = max(sites.count(), 1)
    block_count = math.ceil(site_count / BLOCK_ROWS)
    depth = min(math.ceil(math.log2(block_count)), MAX_DEPTH)
    shard_count = math.ceil(block_count / 2**depth)
    sample = sites.sample(
        min(1.0, _SAMPLES_PER_LEAF * 2**depth / site_count), seed=0
    ).select("vector")
    tree = _KDTree(
        np.array(list(sample.toArrow()["vector"].to_numpy()) if depth else []), depth
    )

    schema = "site string, vector array<double>, radius double"
    shard_id = F.pmod(F.hash("site"), F.lit(shard_count))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(shard_count - 1)))

    def route_to_leaves(df: DataFrame) -> DataFrame:
        return df.mapInPandas(tree.route, f"{schema}, box long")

    def compute_search_radius(block: pd.DataFrame) -> pd.DataFrame:
        kth_distance = _kth_smallest(
            _pairwise_distances(block["vector"], block["vector"]), wanted
        )
        return block[["site", "vector"]].assign(
            radius=kth_distance + (kth_distance + 1) * _ROUNDING_TOLERANCE
        )

    indexed_sites = route_to_leaves(
        sites.withColumn("radius", F.lit(_STAY))
    ).withColumn("shard", shard_id)
    with_radius = indexed_sites.groupBy("box", "shard").applyInPandas(
        compute_search_radius, schema
    )
    # Salt queries by `lane` to spread out large leaves; each lane searches all of a leaf's shards.
    queries = (
        route_to_leaves(with_radius)
        .withColumn("lane", shard_id)
        .withColumn("shard", all_shard_ids)
    )
    candidates = indexed_sites.select(
        "site", "vector", "box", "shard", all_shard_ids
    ).toDF("near_site", "near_vector", "host_box", "host_shard", "host_lane")
    return (
        queries.groupBy("box", "shard", "lane")
        .cogroup(candidates.groupBy("host_box", "host_shard", "host_lane"))
        .applyInPandas(
            partial(_search, wanted), "site string, near_site string, distance double"
        )
    )


class _KDTree:
    """A k-d tree on a sample's principal axes, with median splits on the highest-variance axis."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.levels = []
        self.rotation = None
        if len(sample) < 2:
            return
        self.rotation = np.linalg.eigh(np.atleast_2d(np.cov(sample.T))).eigenvectors
        nodes = [sample @ self.rotation]
        for _ in range(depth):
            axes = [node.var(axis=0).argmax() if len(node) else 0 for node in nodes]
            splits = [
                np.median(node[:, a]) if len(node) else 0.0
                for node, a in zip(nodes, axes)
            ]
            self.levels.append((np.array(axes), np.array(splits)))
            nodes = [
                node[(node[:, axis] > split) == is_upper]
                for node, axis, split in zip(nodes, axes, splits)
                for is_upper in (False, True)
            ]

    def route(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Replicate each row to its own leaf (`box`) and every other leaf within its `radius`."""
        for batch in filter(len, batches):
            vectors = np.stack(batch["vector"])
            if self.levels:
                vectors = vectors @ self.rotation
            radius = batch["radius"].to_numpy()
            row_ids = np.arange(len(batch))
            node_ids = np.zeros(len(batch), dtype=np.int64)
            offsets = np.zeros_like(vectors)
            for axes, splits in self.levels:
                split_offset = vectors[row_ids, axes[node_ids]] - splits[node_ids]
                far_offsets = offsets.copy()
                far_offsets[np.arange(len(row_ids)), axes[node_ids]] = split_offset
                crosses_split = np.linalg.norm(far_offsets, axis=1) <= radius[row_ids]
                near_child = 2 * node_ids + (split_offset > 0)
                row_ids = np.concatenate([row_ids, row_ids[crosses_split]])
                node_ids = np.concatenate([near_child, near_child[crosses_split] ^ 1])
                offsets = np.concatenate([offsets, far_offsets[crosses_split]])
            yield batch.iloc[row_ids].assign(box=node_ids)


def _search(wanted: int, visitors: pd.DataFrame, hosts: pd.DataFrame) -> pd.DataFrame:
    results = [pd.DataFrame()]
    for start in range(0, len(visitors) if len(hosts) else 0, BLOCK_ROWS):
        queries = visitors.iloc[start : start + BLOCK_ROWS]
        distances = _pairwise_distances(queries["vector"], hosts["near_vector"])
        max_distance = np.minimum(
            queries["radius"].to_numpy(), _kth_smallest(distances, wanted)
        )
        query_idx, candidate_idx = np.nonzero(distances <= max_distance[:, None])
        pairs = {
            "site": queries["site"].to_numpy()[query_idx],
            "near_site": hosts["near_site"].to_numpy()[candidate_idx],
            "distance": distances[query_idx, candidate_idx],
        }
        results.append(pd.DataFrame(pairs))
    return pd.concat(results)


def _pairwise_distances(left: pd.Series, right: pd.Series) -> np.ndarray:
    axes = zip(np.stack(left).T, np.stack(right).T, strict=True)
    return np.sqrt(sum(np.subtract.outer(x, y) ** 2 for x, y in axes))


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]
