"""Tests for distributed operators against naive single-machine reference implementations."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.support import assert_rows_equal, physical_plan, collect_rows, settings
from yearweave.operators import nearest
from yearweave.operators.balance import lookup
from yearweave.operators.ordering import with_row_number, with_running_sum
from yearweave.operators.spelling import find_fuzzy_matches
from yearweave.workspace import append, create_literal_df


def test_small_lookup_table_is_broadcast(spark):
    lookup_df = create_literal_df(spark, [(1, "one")], "id long, word string")
    assert "BroadcastHashJoin" in physical_plan(
        lookup(spark.range(5), lookup_df, ["id"])
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_spreads_hot_key_across_partitions(spark, as_if_large, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 16_000, numPartitions=8).select(key)
    lookup_df = spark.range(8_000).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    joined = lookup(skewed_df, lookup_df, ["key"])

    partition_stats = collect_rows(
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.count("found"))
    )
    _, row_counts, match_counts = zip(*partition_stats)
    assert "Broadcast" not in physical_plan(joined)
    assert (sum(row_counts), sum(match_counts)) == (
        16_000,
        4_000 if hot_key is None else 12_000,
    )
    assert max(row_counts) < 6_000


def test_lookup_with_precomputed_counts_does_not_scan_input_eagerly(spark, as_if_large):
    failing_df = spark.range(1_000).select(
        F.raise_error("read").cast("long").alias("key")
    )
    lookup_df = create_literal_df(spark, [(0, 900), (1, 100)], "key long, n long")
    assert lookup(failing_df, lookup_df, ["key"], counts="n").columns == ["key", "n"]


def test_salting_scales_with_key_frequency_and_partition_count(spark, as_if_large):
    """Key 1 has only 1/256 of the rows, but that is twice the average size of 512 partitions."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 2 == 0, 0)
        .when(row_id % 256 == 1, 1)
        .otherwise(2 + row_id % 4_099)
    )
    skewed_df = spark.range(0, 2**16, numPartitions=16).select(key.alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": 512}):
        lookup_df = create_literal_df(
            spark,
            Counter(k for k, in collect_rows(skewed_df)).items(),
            "key long, n long",
        )
        joined = lookup(skewed_df, lookup_df, ["key"], counts="n")
        assignments = collect_rows(
            joined.filter("n > 0").select("key", F.spark_partition_id())
        )
    partition_counts = Counter(key for key, _ in set(assignments))
    assert len(assignments) == 2**16
    assert (
        partition_counts.pop(0) > 12
        and partition_counts.pop(1) == 4
        and set(partition_counts.values()) == {1}
    )


def test_running_sums_carry_across_partitions(spark, as_if_large):
    rng = Random(0)
    groups = [rng.choices(range(-5, 6), k=size) for size in (2, 900, 1, 90)]
    rows = [
        (key, *step)
        for key, weights in enumerate(groups)
        for step in enumerate(weights)
    ]
    totals = [total for weights in groups for total in accumulate(weights)]
    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "key int, step int, weight int"
    )

    summed = with_running_sum(df, "total", F.col("weight"), ["step"], ["key"])
    assert_rows_equal(summed, [(*row, total) for row, total in zip(rows, totals)])
    numbered = with_row_number(df, ["key", "step"])
    assert_rows_equal(
        numbered, [(*row, position) for position, row in enumerate(rows, start=1)]
    )


def _random_edges(seed: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    forward_edges = [
        (rng.randrange(max(n - 6, 0), n), n) for n in range(3, 60) for _ in range(2)
    ]
    return [*forward_edges, (52, 50), (50, 52), (45, 45), (70, 71), (71, 70)]


GRAPHS = {
    "long chain": [(node, node + 1) for node in range(300)],
    "loops and shortcuts": _random_edges(0),
    "hub": [(n, 50) for n in range(30)] + [(50, n) for n in range(60, 90)] + [(60, 99)],
    "only a loop": [(0, 1), (1, 2), (2, 0)],
}


def test_fuzzy_matching_finds_all_pairs_across_string_lengths(spark):
    rng = Random(0)

    def add_typos(word: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *"abé🌍"])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    stems = [
        "".join(rng.choices("abé🌍", k=size))
        for size in (0, 1, 3, 8, 15, 16, 17, 32, 50)
    ]
    texts, candidates = ({add_typos(stem) for stem in stems * 14} for _ in range(2))
    expected = [
        (text, candidate, distance)
        for text in texts
        for candidate in candidates
        if abs(len(text) - len(candidate)) <= 2
        and (distance := edit_distance(text, candidate)) <= 2
    ]
    dfs = (
        create_literal_df(spark, zip(words), "word string")
        for words in (texts, candidates)
    )
    assert_rows_equal(find_fuzzy_matches(*dfs), expected)


@pytest.mark.parametrize(
    ("size", "block_rows", "max_depth"),
    [(1, 512, 15), (4, 512, 15), (500, 8, 15), (500, 32, 2)],
)
def test_nearest_neighbours_are_exact(spark, monkeypatch, size, block_rows, max_depth):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest, "MAX_DEPTH", max_depth)
    vectors = np.random.default_rng(0).standard_t(2, (size, 4))
    vectors[: size // 3] = vectors[0]
    points = {f"p{index:03d}": vector.tolist() for index, vector in enumerate(vectors)}

    expected = []
    for name, vector in points.items():
        ranked = sorted(
            (math.dist(vector, points[peer]), peer) for peer in points if peer != name
        )
        expected += [
            (name, rank, peer, distance)
            for rank, (distance, peer) in enumerate(ranked[:5], 1)
        ]
    df = create_literal_df(spark, points.items(), "name string, vector array<double>")
    assert_rows_equal(nearest.find_nearest_neighbours(df, 5), expected)
