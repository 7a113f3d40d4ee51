"""Tests for near-duplicate detection, weighted MinHash and connected components."""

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
from tests.support import assert_rows_equal, sample_dir
from yearweave.llm import jobs, near_dedup
from yearweave.llm.components import connected_components
from yearweave.llm.near_dedup import find_near_duplicates
from yearweave.llm.prefix_filter import prefix_lengths, has_prefix_overlap
from yearweave.llm.weighted_minhash import WeightedMinHash
from yearweave.workspace import create_literal_df


def perturb_text(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("n_features", [3, 200, 20_000])
def test_minhash_collision_rate_estimates_weighted_jaccard_similarity(n_features):
    rng = np.random.default_rng(1)
    sampler = WeightedMinHash(25, 5)
    errors = []
    for _ in range(30):
        hashes = rng.integers(2**64, size=n_features, dtype=np.uint64)
        weights_a, weights_b = rng.uniform(0.1, 20, (2, n_features))
        collision_rate = np.mean(
            sampler.samples(hashes, weights_a) == sampler.samples(hashes, weights_b)
        )
        errors.append(
            collision_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.06


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [(200, leaf) for leaf in range(100, 120)]
    components_df = connected_components(
        create_literal_df(spark, edges, "doc long, parent long")
    )
    assert_rows_equal(
        components_df,
        [(n, 0) for n in range(1, 60)] + [(n, 100) for n in (*range(101, 120), 200)],
    )


def test_clusters_near_duplicates_but_not_pages_that_only_share_boilerplate(spark):
    article = random_text(1, 200)
    footer = random_text(2, 200)
    pages = [f"{random_text(10 + n, 15)} {footer}" for n in range(40)]
    texts = [article, article.replace("a", "A"), perturb_text(article, 1), article]
    texts += ["a b", "A  b", "a b c"]
    class_ids = collect_by_doc_id(
        find_near_duplicates(documents(spark, [*texts, None, " ", *pages])), "class_id"
    )
    # Any two of these pages share 87% of their shingles, so they are near-duplicates.
    assert class_ids == [0, 0, 0, 0, 4, 4, 6, 7, 7, *[9] * 40]

    pages = [f"{random_text(10 + n, 30)} {footer}" for n in range(40)]
    assert collect_by_doc_id(
        find_near_duplicates(documents(spark, pages)), "class_id"
    ) == list(range(40))


@pytest.mark.parametrize("n_copies", [2, 400])
def test_finds_near_duplicates_regardless_of_group_size(spark, n_copies):
    # Four edits in 200 words give an unweighted Jaccard similarity of at least 0.81; eight give 0.66.
    original = random_text(0, 200).split()
    rng = random.Random(0)

    def make_variant(variant_id: int, positions) -> str:
        return " ".join(
            f"edit{variant_id}" if i in positions else w for i, w in enumerate(original)
        )

    similar = [make_variant(n, rng.sample(range(200), 4)) for n in range(n_copies)]
    dissimilar = [make_variant(-n, range(4 + n, 190, 24)) for n in range(1, 11)]
    result_df = find_near_duplicates(
        documents(spark, [" ".join(original), *dissimilar, *similar])
    )
    assert collect_by_doc_id(result_df, "class_id") == [*range(11), *[0] * n_copies]


def test_detects_near_duplicates_just_above_threshold_without_false_positives(spark):
    # Editing one interior word out of 50-54 changes 5 of 46-50 shingles: unweighted Jaccard 0.80-0.82.
    originals = [random_text(seed, 50 + seed % 5).split() for seed in range(300)]
    copies = [[*words[:20], "edited", *words[21:]] for words in originals[:100]]
    result_df = find_near_duplicates(
        documents(spark, map(" ".join, originals + copies))
    )
    assert collect_by_doc_id(result_df, "class_id") == [*range(300), *range(100)]


def test_class_id_is_a_member_doc_id_even_with_duplicate_ids(spark):
    rows = [
        (100, random_text(1, 99)),
        (200, perturb_text(random_text(1, 99), 1)),
        *[(300, "x")] * 2,
        (None, "x"),
    ]
    result_df = find_near_duplicates(
        create_literal_df(spark, rows, "doc_id long, text string")
    )
    expected = [(100, 100), (200, 100), (300, 300), (300, 300), (None, 300)]
    assert_rows_equal(result_df.select("doc_id", "class_id"), expected)


@pytest.mark.parametrize("max_outer_slices", [0, 1_000])
def test_slicing_large_groups_preserves_non_hub_edges(
    spark, as_if_large, monkeypatch, max_outer_slices
):
    monkeypatch.setattr(near_dedup, "MAX_OUTER_SLICES", max_outer_slices)
    monkeypatch.setattr(near_dedup, "SLICE_LOAD", 1_500)
    rng = random.Random(0)
    variants = [random_text(1, 70)]
    for seed in range(70):
        variants.append(perturb_text(rng.choice(variants), seed))
    texts = variants + edge_case_texts()
    expected = brute_force.near_duplicate_classes(texts)
    assert expected[: len(variants)] == [0] * len(variants)
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )

    # Two edits usually drop the similarity below the threshold, so these variants form several classes.
    variants = variants[:1]
    for seed in range(70):
        variant = perturb_text(rng.choice(variants), seed)
        variants.append(variant if seed % 4 else perturb_text(variant, 100 + seed))
    texts = variants + edge_case_texts()
    expected = brute_force.near_duplicate_classes(texts)
    assert 1 < len(set(expected[: len(variants)])) < len(variants) - 20
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, texts)), "class_id")
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_prefixes_of_similar_pair_contain_first_common_shingle(threshold):
    rng = np.random.default_rng(0)
    weights = rng.choice([0, 1, 2], (300, 12), p=[0.15, 0.8, 0.05]) * np.linspace(
        3, 1, 12
    )
    short_mask, long_mask = np.zeros((2, *weights.shape), bool)
    for doc, doc_weights in enumerate(weights):
        shingles = np.flatnonzero(doc_weights)
        lengths = prefix_lengths(
            doc_weights[shingles], doc_weights.sum(), threshold - 1e-9
        )
        short_mask[doc, shingles[: lengths["n_short"]]] = long_mask[
            doc, shingles[: lengths["n_long"]]
        ] = True

    pairs = map(list, combinations(range(len(weights)), 2))
    similar_pairs = [
        p
        for p in pairs
        if weights[p].min(0).sum() >= threshold * weights[p].max(0).sum()
    ]
    assert len(
        similar_pairs
    ) > 1_000 and short_mask.sum() < long_mask.sum() < 0.6 * np.count_nonzero(weights)
    for pair in similar_pairs:
        first_common = np.flatnonzero(weights[pair].min(0))[0]
        assert (
            long_mask[pair, first_common].all() and short_mask[pair, first_common].any()
        )


def test_prefix_filter_requires_overlap_with_a_short_prefix():
    shingles = np.array(
        [[0, 1, 8], [1, 2, 8], [3, 7, 8], [4, 7, 8], [5, 6, 8], [7, 8, 9]]
    )
    n_short = np.array([1, 1, 1, 1, 1, 0])
    n_long = np.array([2, 2, 2, 2, 2, 0])
    has_overlap = has_prefix_overlap(
        shingles.ravel(), np.arange(0, 18, 3), n_short, n_long
    )
    assert has_overlap.tolist() == [True, True, False, False, False, False]


def test_templated_pages_avoid_all_pairs_comparison_without_losing_edges(
    spark, monkeypatch
):
    # Each page shares the template with all others, and a passage with each of its two neighbours.
    template, passages = random_text(0, 440), [
        random_text(1 + n, 12 + n % 7) for n in range(81)
    ]
    pages = [" ".join([template, *passages[n : n + 2]]) for n in range(80)]
    expected = brute_force.near_duplicate_classes(pages)
    assert expected == [0] * len(pages)

    original_verify = near_dedup._verify
    tile_row_counts = []

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    monkeypatch.setattr(near_dedup, "SLICE_LOAD", 2_500)
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, pages)), "class_id")
        == expected
    )
    assert tile_row_counts[-1] <= 4 * len(pages)

    # With longer passages, only some neighbours are near-duplicates.
    passages = [random_text(1 + n, 46 + 3 * (n % 7)) for n in range(81)]
    pages = [" ".join([template, *passages[n : n + 2]]) for n in range(80)]
    expected = brute_force.near_duplicate_classes(pages)
    assert 20 < len(set(expected)) < 75
    assert (
        collect_by_doc_id(find_near_duplicates(documents(spark, pages)), "class_id")
        == expected
    )
    assert tile_row_counts[-1] <= 4 * len(pages)


def test_job_matches_brute_force_on_sample_corpus(spark):
    actual = collect_by_doc_id(
        jobs.near_duplicates(spark, sample_dir("sf0.01")), "class_id", "is_duplicate"
    )
    expected = brute_force.near_duplicate_classes(sample_texts())
    assert len(set(expected)) < len(set(sample_texts()))
    assert actual == [
        (class_id, class_id != doc_id) for doc_id, class_id in enumerate(expected)
    ]
