"""Tests for benchmark contamination detection and the underlying suffix array."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    make_benchmark,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
    sample_texts,
)
from tests.support import assert_rows_equal, sample_dir, read_table_rows
from yearweave.llm import decontamination, jobs
from yearweave.llm.decontamination import find_contamination, longest_matches
from yearweave.llm.suffix_array import SuffixArray

RESULT_COLUMNS = ("n_words", "n_hit", "items", "contaminated")


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2)),
    st.integers(1, 9),
    st.lists(st.integers(-1, 2), min_size=1),
)
def test_suffix_array_finds_longest_match_for_each_query_suffix(text, repeats, query):
    text = [*text * repeats, 999]
    index = SuffixArray(np.array(text))
    assert index.order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    starts = np.arange(len(query))
    lengths, positions = index.longest_matches(
        np.array(query), starts, len(query) - starts
    )
    for start, length, position in zip(starts, lengths, positions, strict=True):
        assert length == max(
            len(commonprefix([query[start:], text[i:]])) for i in index.order
        )
        assert text[position : position + length] == query[start : start + length]


def test_flags_contamination_at_five_percent_word_overlap(spark):
    item = random_text(1, 13)
    texts = [f"{random_text(2, 247)}, {item}!", f"{random_text(2, 248)} {item}"]
    texts += [random_text(1, 12), "So: YES-no", "Él"]
    benchmark_df = make_benchmark(
        spark, [(10, item), (9, item), (2, "yes no"), (3, "él"), (4, "?!")]
    )
    assert collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark_df), *RESULT_COLUMNS
    ) == [
        (260, 13, ["10", "9"], True),
        (261, 13, ["10", "9"], False),
        (12, 0, [], False),
        (3, 2, ["2"], True),
        (1, 0, [], False),
    ]


@pytest.mark.parametrize("part_bytes", [2**20, 1_500])
def test_edge_cases_match_brute_force_with_single_and_multipart_benchmark(
    spark, as_if_large, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
    texts = edge_case_texts()
    items = [*enumerate(texts[:13]), (12, "b é"), (12, "b é"), (None, "the the a")]
    result_df = find_contamination(
        documents(spark, texts), make_benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force.contamination(
        texts, items, 13
    )


def test_materializes_only_hits_between_benchmark_parts(spark, monkeypatch):
    stored_dfs = []
    original_stored = decontamination.stored
    monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", 200)
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: stored_dfs.append(df) or original_stored(df),
    )
    items = [(item_id, random_text(item_id, 13)) for item_id in range(5)]
    docs_df = documents(spark, [" ".join(text for _, text in items), "clean"])
    result_df = find_contamination(docs_df, make_benchmark(spark, items))
    assert collect_by_doc_id(result_df, "n_hit", "items") == [
        (65, list("01234")),
        (0, []),
    ]
    assert {name for df in stored_dfs for name in df.columns} == {
        "digest",
        "hit_words",
        "items",
    }


def test_shard_search_skips_suffixes_without_matching_prefix():
    items = pa.table(
        {"item_id": ["0"] * 500, "text": [random_text(seed, 20) for seed in range(500)]}
    )
    suffix_index = decontamination._BenchmarkSuffixIndex(items, 13)
    search = decontamination._ShardSearch(
        pa.array([random_text(7, 15), random_text(999, 50)]), suffix_index
    )
    assert search.lengths.tolist() == list(range(15, 7, -1))


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        documents(spark, ["a b", None]), make_benchmark(spark, [])
    )
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == [
        (2, 0, [], False),
        (0, 0, [], False),
    ]


def test_longest_matches_report_positions_within_document_boundaries(spark):
    docs_df = documents(spark, ["x a b c", "d e", "y y b c d y"])
    matches_df = longest_matches(
        docs_df, make_benchmark(spark, [(7, "a b c d e")]), min_words=2
    )
    assert_rows_equal(
        matches_df,
        [("7", 0, 3, 0, 1), ("7", 1, 3, 2, 2), ("7", 2, 2, 2, 3), ("7", 3, 2, 1, 0)],
    )


def test_job_matches_brute_force_on_sample_corpus(spark):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir("sf0.01"), "benchmark")
    ]
    expected = [
        (n_words, n_hit, len(ids), brute_force.sha256(",".join(ids)), is_contaminated)
        for n_words, n_hit, ids, is_contaminated in brute_force.contamination(
            sample_texts(), items, 13
        )
    ]
    result_df = jobs.benchmark_overlap(spark, sample_dir("sf0.01"))
    assert any(row[-1] for row in expected)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == expected
