"""Link all 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

The distance table stores each fingerprint's Hamming distances to 80 pivots. By the triangle
inequality, the largest difference between two rows is a lower bound on the distance between their
fingerprints. Pairs are pruned by this bound, and only the remaining candidates are compared.

The pivots are chosen so that the table can be partitioned into cells without missing a pair. They
form 16 families, each with a random anchor and four pivots that flip one of the four bits assigned
to that family. A family's distances relative to its anchor depend only on those four bits. With the
families split into `radius + 2` groups, two close fingerprints therefore match in at least two
groups and share the cell keyed by those two. Oversized cells are split again on their free
families, which are those not yet part of the cell key.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.llm import blocks
from yearweave.llm.corpus import stored
from yearweave.operators.balance import lookup

# Larger cells are split again. A cell that cannot be split has at most 16 ** radius members.
CELL_MEMBERS = 512
MAX_RADIUS = 3

_FAMILIES, _FAMILY_BITS = 16, 4
_ANCHORS = np.random.default_rng(0).integers(
    2**64, size=(_FAMILIES, 1), dtype=np.uint64
)
_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)).reshape(
    _FAMILIES, _FAMILY_BITS
)
PIVOTS = np.hstack([_ANCHORS, _ANCHORS ^ _BITS])

# `free` is a bitmask of the families in which the members of the cell may differ.
_MEMBERS_SCHEMA = "doc long, fingerprint long, free long, cell long"


def link_close_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges from `doc` to a smaller `parent` that connect all pairs within `radius` bits.

    `fingerprints` must have one `doc` per distinct `fingerprint`. Each cell contributes a spanning
    forest rather than all of its pairs.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS} bits")
    pending = fingerprints.select(
        "doc", "fingerprint", F.lit(2**_FAMILIES - 1).alias("free")
    )
    cells = []
    while True:
        members = stored(
            pending.mapInArrow(partial(_split_cells, radius), _MEMBERS_SCHEMA)
        )
        needs_split = (F.count("*") > CELL_MEMBERS) & (
            F.max(F.bit_count("free")) > radius
        )
        sizes = members.groupBy("cell").agg(
            F.count("*").alias("n"), needs_split.alias("crowded")
        )
        sizes = stored(sizes.filter("n > 1"))
        members = lookup(members, sizes, ["cell"], "inner", counts="n")
        member_set = F.collect_set(F.struct("doc", "fingerprint")).alias("members")
        cells.append(members.filter("NOT crowded").groupBy("cell").agg(member_set))
        if sizes.filter("crowded").isEmpty():
            link = partial(_link_cells, radius)
            return reduce(DataFrame.union, cells).mapInArrow(
                link, "doc long, parent long"
            )
        pending = (
            members.filter("crowded").select("doc", "fingerprint", "free").distinct()
        )


def distance_table(fingerprints: np.ndarray) -> np.ndarray:
    """Return Hamming distances to the pivots, indexed by fingerprint, family and pivot."""
    columns = [
        np.bitwise_count(fingerprints.view(np.uint64) ^ pivot)
        for pivot in PIVOTS.ravel()
    ]
    return (
        np.stack(columns, axis=1)
        .view(np.int8)
        .reshape(len(fingerprints), *PIVOTS.shape)
    )


def close_pairs(
    cell_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes of same-cell pairs within `radius` bits, in batches of bounded size.

    Each cell is sorted by distance to the first pivot, so the scan can stop once that distance
    alone differs by more than `radius`.
    """
    table = distance_table(fingerprints).reshape(len(fingerprints), PIVOTS.size)
    sort_key = cell_ids.astype(np.int64) * 128 + table[:, 0]
    order = np.argsort(sort_key, kind="stable")
    sort_key = sort_key[order]
    table = table[order]
    fingerprints = fingerprints[order]
    max_gaps = (
        np.searchsorted(sort_key, sort_key + radius, "right")
        - np.arange(len(sort_key))
        - 1
    )
    active = np.arange(len(sort_key))
    for gap in range(1, max_gaps.max(initial=0) + 1):
        active = active[max_gaps[active] >= gap]
        candidates = active[
            np.abs(table[active] - table[active + gap]).max(axis=1) <= radius
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + gap]).view(
            np.uint64
        )
        verified = candidates[np.bitwise_count(diff_bits) <= radius]
        yield order[verified], order[verified + gap]


def _split_cells(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each member to one subcell for each combination of groups that remain free."""
    for batch in batches:
        table = distance_table(batch["fingerprint"].to_numpy())
        differences = (table[:, :, 1:] - table[:, :, :1]).view(np.uint32)[:, :, 0]
        signatures = blocks.combine_hashes(differences.astype(np.uint64), PIVOTS[:, 0])
        free_masks = batch["free"].to_numpy()
        for free_mask in np.unique(free_masks).tolist():
            rows = np.flatnonzero(free_masks == free_mask)
            members = batch.select(["doc", "fingerprint"]).take(rows)
            row_signatures = signatures[rows]
            for submask in _free_family_subsets(free_mask, radius):
                fixed = [
                    family for family in range(_FAMILIES) if not submask >> family & 1
                ]
                cell_ids = row_signatures[:, fixed].sum(axis=1).view(np.int64)
                yield pa.record_batch(
                    [*members.columns, np.full(len(rows), submask), cell_ids],
                    ["doc", "fingerprint", "free", "cell"],
                )


def _free_family_subsets(free_mask: int, radius: int) -> list[int]:
    """Return submasks of `free_mask` such that any `radius` of its families lie within one."""
    families = [1 << family for family in range(_FAMILIES) if free_mask >> family & 1]
    groups = np.array_split(families, min(len(families), radius + 2))
    return [
        sum(masks)
        for masks in combinations([int(group.sum()) for group in groups], radius)
    ]


def _link_cells(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in blocks.iter_releasing_memory(batches):
        cell_ids = pc.list_parent_indices(batch["members"]).to_numpy()
        docs, fingerprints = (
            field.to_numpy() for field in pc.list_flatten(batch["members"]).flatten()
        )
        docs, doc_index = np.unique(docs, return_inverse=True)
        roots = np.arange(len(docs))
        for left, right in close_pairs(cell_ids, fingerprints, radius):
            roots = _union_pairs(roots, doc_index[left], doc_index[right])
        yield pa.record_batch({"doc": docs, "parent": docs[roots]}).filter(
            docs != docs[roots]
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the given pairs and return the smallest index in each element's component."""
    while (roots[left] != roots[right]).any():
        lower, higher = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, higher, lower)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
