"""Tests for weighted source mixing and the underlying splitting tree."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    random_text,
    sample_documents,
)
from tests.support import assert_rows_equal, large_data_paths, collect_rows, sample_dir
from yearweave.llm import jobs
from yearweave.llm.mixing import (
    capped_shares,
    round_robin_weights,
    mix_sources,
    permuted_blocks,
)
from yearweave.llm.splitting_tree import multivariate_hypergeometric, split_quotas
from yearweave.workspace import create_literal_df


def sample_hypergeometric(
    spark, counts: list[int], sample_size: int, n_trials: int
) -> list[tuple]:
    counts = F.lit(counts).cast("array<long>")
    sample_size = F.lit(sample_size).cast("long")
    samples_df = spark.range(n_trials).select(
        multivariate_hypergeometric(counts, sample_size, F.col("id"))
    )
    return [tuple(row) for (row,) in collect_rows(samples_df)]


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert capped_shares(120, [1, 2, 3], [999, 50, 6]) == [64, 50, 6]
    assert capped_shares(120, [1, 0, 3], [10, 50, 0]) == [10, 0, 0]


def test_small_samples_follow_exact_distribution(spark):
    outcome_counts = Counter(sample_hypergeometric(spark, [3, 0, 5, 2], 4, 20_000))
    assert len(outcome_counts) == 11
    for outcome, count in outcome_counts.items():
        probability = math.prod(map(math.comb, [3, 0, 5, 2], outcome)) / math.comb(
            10, 4
        )
        assert sum(outcome) == 4 and count / 20_000 == pytest.approx(
            probability, abs=0.01
        )


def test_large_samples_have_expected_mean_and_stddev(spark):
    first_counts = np.array(
        sample_hypergeometric(spark, [100_000, 300_000], 200_000, 400)
    )[:, 0]
    assert first_counts.mean() == pytest.approx(50_000, abs=25)
    assert first_counts.std() == pytest.approx(
        math.sqrt(200_000 * 0.25 * 0.75 * 0.5), rel=0.12
    )


@pytest.mark.parametrize("n_shards", [1, 11, 300])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, n_shards):
    quotas = [700, 0, 3, 250]
    shard_sizes = Counter()
    blocks = defaultdict(list)
    for shard, source, first_block, n_blocks in collect_rows(
        split_quotas(spark, quotas, n_shards)
    ):
        shard_sizes[shard] += n_blocks
        blocks[source] += range(first_block, first_block + n_blocks)
    assert [sorted(blocks[source]) for source in range(4)] == [
        list(range(n)) for n in quotas
    ]
    assert (
        sorted(shard_sizes) == list(range(n_shards))
        and np.ptp(list(shard_sizes.values())) <= 1
    )


def test_blocks_are_permuted_within_quotas_of_any_size(spark):
    quotas = [0, 1, 2, 360, 2**31 - 1, 10**15]
    ranges = [
        (0, source, max(n - 360, 0), min(n, 360)) for source, n in enumerate(quotas)
    ]
    ranges_df = create_literal_df(
        spark, ranges, "shard int, source int, first_block long, n_blocks long"
    )
    blocks = [
        row[1:] for row in collect_rows(permuted_blocks(ranges_df, quotas, seed=1))
    ]
    assert len(set(blocks)) == len(blocks) == 3 + 3 * 360
    assert all(0 <= block < quotas[source] for source, block in blocks)


def test_downsamples_and_upsamples_sources_deterministically(spark):
    sources = ["big"] * 400 + ["small"] * 10 + [None] * 80 + ["unwanted"] * 10
    docs_df = create_literal_df(
        spark,
        [(n, random_text(n, 10), s) for n, s in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    mix_config = {
        "weights": {"big": 1, "small": 5, None: 1, "absent": 9},
        "shard_words": 1_000,
    }
    mix = mix_sources(docs_df, **mix_config)
    assert_rows_equal(
        mix.account.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.max("taken")
        ),
        [
            ("big", 4000, 2350.0, 2350, 10),
            ("small", 100, 300.0, 300, 30),
            (None, 800, 2350.0, 2350, 30),
            ("unwanted", None, 0.0, 0, 0),
        ],
    )

    assignments = sorted(
        collect_rows(mix.documents.select("shard", "position", "doc_id", "epoch"))
    )
    assert len({row[2:] for row in assignments}) == len(assignments) == 500
    for shard in range(5):
        _, positions, ids, _ = zip(*(row for row in assignments if row[0] == shard))
        assert positions == tuple(range(len(ids))) and 85 < len(ids) < 115
        assert {"big", None} <= {sources[doc_id] for doc_id in ids[:30]}
    with large_data_paths(spark):
        rerun_df = mix_sources(docs_df.repartition(3), **mix_config).documents
        assert_rows_equal(
            rerun_df.select("shard", "position", "doc_id", "epoch"), assignments
        )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    rows = [(0, "", source) for source in ("é", None, "b", "Z", "b", "")]
    docs_df = create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    assert round_robin_weights(docs_df) == {"": 1, "Z": 2, "b": 3, "é": 1, None: 2}
    with pytest.raises(ValueError, match="sources"):
        round_robin_weights(docs_df, max_sources=4)


def test_job_meets_source_targets_on_sample_corpus(spark):
    actual = collect_by_doc_id(
        jobs.source_mix(spark, sample_dir("sf0.01")), "size", "target", "taken"
    )
    by_source = defaultdict(list)
    for row, (size, target, taken) in zip(sample_documents(), actual, strict=True):
        assert size == len(brute_force.words(row["text"])) and taken in range(
            0, 4 * size, size
        )
        by_source[row["source"]].append((size, target, taken))
    weights = [1 + rank % 3 for rank in range(len(by_source))]
    words_per_weight = sum(size for size, _, _ in actual) / sum(weights)
    for source, weight in zip(sorted(by_source), weights, strict=True):
        sizes, targets, taken = zip(*by_source[source])
        assert targets[0] == pytest.approx(weight * words_per_weight)
        assert abs(sum(taken) - targets[0]) <= max(sizes) / 2 + 1


def test_job_matches_brute_force_with_capped_and_null_sources_and_long_text(
    spark, tmp_path
):
    sources = ["big"] * 500 + ["capped"] * 5 + [None] * 150
    rows = [
        (n, random_text(n, 900 * (n % 4)) or None, source)
        for n, source in enumerate(sources)
    ]
    rows.append((len(rows), random_text(0, 300_000), "big"))
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.source_mix(spark, str(tmp_path)).toArrow()
    expected = brute_force.mixing_summary(rows)
    assert {n_draws for *_, n_draws in expected} == {0, 1, 3}
    assert_rows_equal(
        actual.select(range(5)), [(*row[:4], row[1] * row[4]) for row in expected]
    )

    draws_by_shard = defaultdict(list)
    for doc_id, *_, doc_shards, positions in collect_rows(actual):
        for epoch, (shard, position) in enumerate(
            zip(doc_shards, positions, strict=True)
        ):
            shuffle_key = brute_force.spark_hash((doc_id, 8), (epoch, 4), (0, 4))
            draws_by_shard[shard].append((shuffle_key, position))
    assert sorted(draws_by_shard) == list(range(16))
    assert sum(map(len, draws_by_shard.values())) == sum(
        n_draws for *_, n_draws in expected
    )
    for draws in draws_by_shard.values():
        assert [position for _, position in sorted(draws)] == list(range(len(draws)))


def test_split_quotas_handles_thousands_of_sources(spark):
    quotas = [1 + source % 7 for source in range(5_000)]
    ranges_pdf = split_quotas(spark, quotas, 256).toPandas()
    assert ranges_pdf.groupby("source")["n_blocks"].sum().tolist() == quotas
    assert np.ptp(ranges_pdf.groupby("shard")["n_blocks"].sum()) <= 1
