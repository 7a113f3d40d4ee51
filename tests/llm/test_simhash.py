"""Tests for SimHash near-duplicate components and the underlying pivot tables."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
    sample_texts,
)
from tests.support import collect_rows, sample_dir
from yearweave.llm import jobs, pivot_tables
from yearweave.llm.simhash import find_simhash_duplicates
from yearweave.workspace import create_literal_df


def expected_rows(texts) -> list[tuple]:
    fingerprints = list(map(brute_force.simhash, texts))
    components = brute_force.hamming_components(fingerprints, 2)
    return [
        (f"{bits:016x}", component_id)
        for bits, component_id in zip(fingerprints, components, strict=True)
    ]


def clustered_fingerprints(seed: int, size: int) -> list[int]:
    """Generate distinct fingerprints clustered around all zeros, all ones and a random centre."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = rng.sample(range(64), 40)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 5)))
        for _ in range(size)
    )
    return sorted({rng.choice(centres) ^ mask for mask in flip_masks})


def to_signed(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_close_pairs_match_brute_force_within_each_cell(radius):
    fingerprints = clustered_fingerprints(radius, 400)
    batches = pivot_tables.close_pairs(
        np.arange(len(fingerprints)) % 2, to_signed(fingerprints), radius
    )
    pairs = sorted(
        tuple(sorted(pair)) for left, right in batches for pair in zip(left, right)
    )
    assert pairs == [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (a - b) % 2 == 0
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def test_pivot_table_prunes_nearly_all_distant_pairs_in_a_cell():
    same_prefix_fingerprints = np.random.default_rng(0).integers(2**32, size=20_000)
    table = pivot_tables.distance_table(same_prefix_fingerprints)
    assert np.mean(np.abs(table[1:] - table[:-1]).max(axis=(1, 2)) <= 2) < 0.001


@pytest.mark.parametrize("radius", [2, 3])
def test_splitting_oversized_cells_preserves_components(spark, monkeypatch, radius):
    monkeypatch.setattr(pivot_tables, "CELL_MEMBERS", 3)
    fingerprints = clustered_fingerprints(0, 500)
    df = create_literal_df(
        spark, enumerate(to_signed(fingerprints).tolist()), "doc long, fingerprint long"
    )
    labels = list(range(len(fingerprints)))
    for edge in collect_rows(pivot_tables.link_close_fingerprints(df, radius)):
        min_label, max_label = sorted(labels[node] for node in edge)
        labels = [min_label if label == max_label else label for label in labels]
    assert labels == brute_force.hamming_components(fingerprints, radius)
    assert 3 < len(set(labels)) < len(fingerprints) - 100


def test_edge_cases_and_near_duplicates_match_brute_force(spark, as_if_large):
    article = random_text(1, 3_000).split()
    variants = [
        " ".join([*article[:i], "edit", *article[i + 1 :]])
        for i in range(0, 3_000, 300)
    ]
    texts = [*edge_case_texts(), *variants, "A\tb", "a  B", "É", "é"]
    expected = expected_rows(texts)
    assert len({component_id for _, component_id in expected}) < len(
        {bits for bits, _ in expected}
    )
    result_df = find_simhash_duplicates(documents(spark, texts))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == expected


def test_job_matches_brute_force_on_sample_corpus(spark):
    result_df = jobs.simhash_components(spark, sample_dir("sf0.01"))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == expected_rows(
        sample_texts()
    )
