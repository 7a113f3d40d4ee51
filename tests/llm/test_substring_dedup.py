"""Tests for word-level substring deduplication and the underlying recompression."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    sample_texts,
)
from tests.support import sample_dir
from yearweave.llm import jobs, substring_dedup
from yearweave.llm.recompression import window_symbols
from yearweave.llm.substring_dedup import remove_repeated_words

TOKEN_HASHES = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
tokens = st.lists(st.integers(0, 3), max_size=50)


@settings(deadline=None, database=None, max_examples=300)
@given(tokens.filter(len), tokens, tokens)
def test_window_symbol_is_independent_of_context(window, prefix, suffix):
    isolated_symbols, _ = window_symbols(TOKEN_HASHES[window], len(window))
    context_symbols, _ = window_symbols(
        TOKEN_HASHES[prefix + window + suffix], len(window)
    )
    assert context_symbols[len(prefix)] == isolated_symbols[0]


def test_many_windows_share_one_symbol():
    symbols, _ = window_symbols(TOKEN_HASHES, 35)
    assert len(set(symbols)) < len(TOKEN_HASHES) / 8


def test_removes_all_occurrences_regardless_of_whitespace(spark):
    texts = ["a b c d", "x  a\tb\nc y", "A b c", "k k k k", "p q", "r", "p q r"]
    deduped_df = remove_repeated_words(documents(spark, texts), window=3)
    assert collect_by_doc_id(deduped_df, "text") == [
        "d",
        "x y",
        "A b c",
        "",
        "p q",
        "r",
        "p q r",
    ]


@pytest.mark.parametrize("width, group", [(1, 5), (6, 2), (35, 10**9), (35, 2)])
def test_edge_cases_match_brute_force_with_and_without_symbol_skew(
    spark, as_if_large, monkeypatch, width, group
):
    monkeypatch.setattr(substring_dedup, "MAX_SYMBOL_GROUP", group)
    texts = edge_case_texts(width)[: None if width > 6 else -1]
    deduped_df = remove_repeated_words(documents(spark, texts), width)
    assert collect_by_doc_id(
        deduped_df, "n_words", "n_removed", "text"
    ) == brute_force.repeated_words(texts, width)


def test_job_matches_brute_force_on_sample_corpus(spark):
    result_df = jobs.substring_dedup(spark, sample_dir("sf0.01"))
    expected = brute_force.repeated_words(sample_texts(), 35)
    expected = [
        (*counts, brute_force.sha256(kept_text)) for *counts, kept_text in expected
    ]
    assert (
        collect_by_doc_id(result_df, "n_words", "n_removed", "kept_sha256") == expected
    )
