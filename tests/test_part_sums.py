"""Tests for the subset-sum search that finds which series add up to a target series."""

from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows_equal, collect_rows
from yearweave.operators import part_sums, sum_search
from yearweave.operators.part_sums import TileParts, MatchCriteria
from yearweave.workspace import create_literal_df, materialize

STANDARDS = [
    MatchCriteria(0.002),
    MatchCriteria(0.002, 0.1),
    MatchCriteria(0.02, min_share=0.9),
]

SERIES_SCHEMA = (
    "release_id long, restated boolean, merges boolean, name string, is_whole boolean, "
    "stayed boolean, cells array<struct<cell: long, value: double, scatter: double>>"
)


def generate_planted_sums(
    spark, trials: list[tuple[int, int, float]], n_cells: int = 10
):
    """Return the series and expected subset for each (candidate count, subset size, bias) trial."""
    rows, expected = [], []
    for release_id, (n_parts, subset_size, bias) in enumerate(trials):
        rng = np.random.default_rng(release_id)
        series = {f"P{n:03d}": rng.uniform(10, 90, n_cells) for n in range(n_parts)}
        expected.append(
            (
                release_id,
                sorted(rng.choice(list(series), subset_size, replace=False).tolist()),
            )
        )
        series["whole"] = sum(series[name] for name in expected[-1][1]) * bias
        for name, values in series.items():
            cells = [(cell, value, 0.0) for cell, value in enumerate(values)]
            rows.append(
                (release_id, bias != 1, False, name, name == "whole", False, cells)
            )
    return materialize(create_literal_df(spark, rows, SERIES_SCHEMA)), expected


@pytest.mark.parametrize("standard", STANDARDS)
@pytest.mark.parametrize("n_parts, size", [(500, 2), (50, 3)])
def test_finds_subset_when_series_far_outnumber_cells(standard, n_parts, size):
    for seed in range(5):
        series = np.random.default_rng(seed).uniform(10, 90, (n_parts, 10))
        target = series[:size].sum(axis=0) * (1 + standard.max_bias / 2)
        best_fit, *_ = TileParts(series, np.zeros(n_parts)).best_fits(
            target, range(2, size + 1), standard
        )
        assert best_fit.parts == tuple(range(size))


@pytest.mark.parametrize("standard", STANDARDS)
def test_tiled_search_matches_brute_force(standard):
    subsets = [
        list(subset) for size in range(2, 10) for subset in combinations(range(9), size)
    ]
    blocks = np.arange(9) // 3
    tiles = [
        np.isin(blocks, block_ids)
        for size in (1, 2, 3)
        for block_ids in combinations(range(3), size)
    ]
    for seed in range(40):
        rng = np.random.default_rng(seed)
        series = rng.integers(-3 * (seed % 2), 9, (9, 9)).astype(float)
        target = series[: 2 + seed % 4].sum(axis=0) + 5 * (rng.random(9) < 0.2)
        series[rng.random(series.shape) < 0.05 * (seed % 3)] = np.nan
        sums = np.array([series[subset].sum(axis=0) for subset in subsets])
        expected_fits = part_sums._find_top_two_fits(target, sums, subsets, standard)
        actual = sorted(
            (-fit.agreeing_cells, len(fit.parts))
            for tile in tiles
            for fit in TileParts(series[tile], blocks[tile]).best_fits(
                target, range(2, 10), standard
            )
        )
        assert actual[:2] == [
            (-n_agreeing, len(subsets[index]))
            for index, _, n_agreeing, _ in expected_fits
        ]


def test_finds_all_planted_sums_among_many_candidates(spark):
    series_df, expected = generate_planted_sums(
        spark, [(300, 3, 1)] * 20 + [(50, 4, 1)] * 20 + [(100, 3, 1.05)]
    )
    matches_df, _ = sum_search.find_subset_sums(series_df)
    assert_rows_equal(matches_df.select("release_id", "parts"), expected)


def test_finds_large_subset_by_fitting(spark):
    series_df, expected = generate_planted_sums(spark, [(60, 15, 1)], n_cells=80)
    assert_rows_equal(
        sum_search.find_subset_sums(series_df)[0].select("release_id", "parts"),
        expected,
    )


def test_search_reports_unfinished_at_limit_and_completes_without_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sum_search, "BLOCK_PLACES", 16)
    series_df, expected = generate_planted_sums(spark, [(70, 4, 1)], n_cells=8)
    matches_df, unfinished_df = sum_search.find_subset_sums(series_df, max_sets=5_000)
    assert matches_df.isEmpty() and collect_rows(unfinished_df.select("name")) == [
        ("whole",)
    ]
    matches_df, unfinished_df = sum_search.find_subset_sums(series_df, max_sets=None)
    assert (
        unfinished_df.isEmpty()
        and collect_rows(matches_df.select("release_id", "parts")) == expected
    )
