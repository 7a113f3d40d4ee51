"""Tests for deduplication of consecutive line spans."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    sample_texts,
)
from tests.support import sample_dir
from yearweave.llm import jobs
from yearweave.llm.line_dedup import remove_repeated_lines


def test_removes_full_matching_span_from_later_occurrences(spark):
    texts = [
        "a\nb\nc\nd\ne",
        "x\nb\nc\n\nd\ne\ny",
        "a\nb\nz",
        "w\nx\nb\nc",
        "k\nk\nk\nk\nk",
    ]
    expected = ["a\nb\nc\nd\ne", "x\ny", "a\nb\nz", "w", "k"]
    assert (
        collect_by_doc_id(remove_repeated_lines(documents(spark, texts)), "text")
        == expected
    )


def test_removes_duplicate_line_pairs_and_long_single_lines(spark):
    long_line = " " + "\t ".join(["w"] * 51)
    short_line = "w " * 50
    texts = [
        f"a\nb\n{long_line}\nc\n{short_line}",
        "x\na\nb",
        f"y\n{long_line}\nz",
        long_line,
        short_line,
    ]
    expected = [texts[0], "x", "y\nz", "", short_line]
    deduped_df = remove_repeated_lines(
        documents(spark, texts), 2, 1, long_line_words=50
    )
    assert collect_by_doc_id(deduped_df, "text") == expected


@pytest.mark.parametrize("width, gram", [(1, 1), (3, 2), (5, 1)])
def test_edge_cases_match_brute_force(spark, as_if_large, width, gram):
    texts = edge_case_texts(width)
    deduped_df = remove_repeated_lines(documents(spark, texts), width, gram)
    assert collect_by_doc_id(
        deduped_df, "n_lines", "n_removed", "text"
    ) == brute_force.repeated_lines(texts, width)


def test_job_matches_brute_force_on_sample_corpus(spark):
    result_df = jobs.line_dedup(spark, sample_dir("sf0.01"))
    expected = brute_force.repeated_lines(sample_texts(), 2, long_line_words=50)
    expected = [
        (*counts, brute_force.sha256(kept_text)) for *counts, kept_text in expected
    ]
    assert (
        collect_by_doc_id(result_df, "n_lines", "n_removed", "kept_sha256") == expected
    )
