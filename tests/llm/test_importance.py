"""Tests for importance resampling of a corpus towards a target distribution."""

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_benchmark,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    random_text,
    sample_texts,
)
from tests.support import collect_rows, sample_dir, read_table_rows
from yearweave.llm import jobs
from yearweave.llm.importance import importance_resample
from yearweave.workspace import create_literal_df

RESULT_COLUMNS = ("n_features", "weight", "score", "rank")


def test_edge_case_texts_and_targets_match_brute_force(spark, as_if_large):
    texts = [*edge_case_texts(), "?", "-a-", "É.b"]
    targets = [None, "", "THE ab, é", edge_case_texts(1)[20]]
    result_df = importance_resample(
        documents(spark, texts), make_benchmark(spark, enumerate(targets)), 30
    )
    assert collect_by_doc_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.importance_sample(texts, targets, 30)


def test_samples_documents_similar_to_target_and_ranks_duplicates_consecutively(spark):
    rows = [(n, random_text(n, 200), None) for n in [*range(38), 5, 5]]
    target_df = make_benchmark(
        spark, [(0, random_text(5, 200)), (1, random_text(9, 200))]
    )
    result_df = importance_resample(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), target_df, percent=10
    )
    ranks = collect_rows(result_df.filter("rank IS NOT NULL").select("rank", "doc_id"))
    # The duplicated text is already frequent in the corpus, so its importance weight is lower.
    assert sorted(ranks) == [(1, 9), (2, 5), (3, 5), (4, 5)]


def test_empty_target_uses_uniform_model(spark):
    texts = [random_text(n, 30) for n in range(25)]
    result_df = importance_resample(documents(spark, texts), make_benchmark(spark, []))
    assert collect_by_doc_id(
        result_df, *RESULT_COLUMNS
    ) == brute_force.importance_sample(texts, [])


def test_job_matches_brute_force_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.01")
    targets = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    expected = brute_force.importance_sample(sample_texts(), targets)
    assert (
        collect_by_doc_id(jobs.importance_sample(spark, data_dir), *RESULT_COLUMNS)
        == expected
    )
