"""Tests for behavior shared by all operators and stages, plus end-to-end pipeline tests."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_benchmark,
    random_text,
    sample_documents,
)
from tests.support import (
    assert_rows_equal,
    physical_plan,
    collect_rows,
    sample_dir,
    read_table_rows,
)
from yearweave.llm import corpus, jobs
from yearweave.llm.decontamination import find_contamination
from yearweave.llm.importance import importance_resample
from yearweave.llm.line_dedup import remove_repeated_lines
from yearweave.llm.mixing import mix_sources
from yearweave.llm.near_dedup import find_near_duplicates
from yearweave.llm.quality import apply_quality_rules
from yearweave.llm.sharding import assign_shards
from yearweave.llm.simhash import find_simhash_duplicates
from yearweave.llm.substring_dedup import remove_repeated_words
from yearweave.llm.suffix_dedup import remove_repeated_bytes
from yearweave.llm.token_counts import Vocabulary, count_tokens
from yearweave.workspace import create_literal_df, materialize

# 60 words on 60 lines, 239 bytes.
TEXT = "\n".join(f"w{number:02d}" for number in range(60))
ROWS = [
    (None, TEXT, None),
    (7, TEXT, "web"),
    (7, TEXT, "web"),
    (1, None, None),
    (2, "", "web"),
]

# Names that collide with the operators' internal columns or contain special characters.
EXTRA_COLUMNS = (
    "doc",
    "rest",
    "Count",
    "starts",
    "words",
    "key",
    "parent",
    "origin",
    "_salt",
    "a.b `c`",
)

# Test case name -> (operator, result column, expected values for ROWS).
OPERATORS = {
    "bytes": (remove_repeated_bytes, "n_removed", [239, 0, 239, 0, 0]),
    "words": (remove_repeated_words, "n_removed", [60, 60, 60, 0, 0]),
    "lines": (remove_repeated_lines, "n_removed", [60, 0, 60, 0, 0]),
    "near": (find_near_duplicates, "is_duplicate", [True, False, True, False, True]),
    "near classes": (find_near_duplicates, "class_id", [7, 7, 7, 1, 1]),
    "simhash": (find_simhash_duplicates, "component_id", [7, 7, 7, 1, 1]),
    "importance": (
        lambda docs: importance_resample(docs, docs),
        "n_features",
        [177, 177, 177, 0, 0],
    ),
    "quality": (apply_quality_rules, "kept", [True, True, True, False, False]),
    "shards": (lambda docs: assign_shards(docs, 3), "shard", [2, 0, 1, 0, 0]),
    "tokens": (
        lambda docs: count_tokens(docs, Vocabulary({"▁": -1})),
        "n_tokens",
        [2, 2, 2, 0, 0],
    ),
    "mix": (
        lambda docs: mix_sources(docs, {None: 1}).account,
        "taken",
        [180, 0, 0, 0, 0],
    ),
    "overlap": (
        lambda docs: find_contamination(
            docs, make_benchmark(docs.sparkSession, [(1, "W03, w04")])
        ),
        "n_hit",
        [2, 2, 2, 0, 0],
    ),
}

# Expected doc IDs per stage for ROWS, ignoring any empty texts sampled by the mixing stage.
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [None, 7, 7],
    "near_dedup": [7, 1],
    "decontamination": [None, 7, 7, 1, 2],
    "mixing": [None, None, 7],
    "sharding": [None, 7, 7, 1, 2],
}


def run_all(spark, rows: list[tuple]) -> dict[str, Future]:
    """Run every operator and stage on `rows`, adding extra columns whose values are their names."""
    extra_columns = [*EXTRA_COLUMNS, *{column for _, column, _ in OPERATORS.values()}]
    docs = create_literal_df(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit(n).alias(n) for n in extra_columns)
    )

    def run(name: str):
        if name in OPERATORS:
            return OPERATORS[name][0](docs).toArrow()
        return dict(corpus_pipeline.STAGES)[name](
            spark, docs, sample_dir("sf0.01")
        ).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(run, name)
            for name in (*EXPECTED_IDS_BY_STAGE, *OPERATORS)
        }


@pytest.fixture(scope="module")
def on_odd_rows(spark):
    return run_all(spark, ROWS)


@pytest.fixture(scope="module")
def on_no_rows(spark):
    return run_all(spark, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_nulls_duplicates_and_column_collisions(on_odd_rows, name):
    result, (_, column, values) = on_odd_rows[name].result(), OPERATORS[name]
    expected = [
        (row[0], row[2], value, *EXTRA_COLUMNS)
        for row, value in zip(ROWS, values, strict=True)
    ]
    assert_rows_equal(
        result.select(["doc_id", "source", column, *EXTRA_COLUMNS]), expected
    )


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stages_handle_nulls_duplicates_and_column_collisions(on_odd_rows, name):
    result, passthrough = on_odd_rows[name].result(), (
        *EXTRA_COLUMNS,
        "kept",
        "is_duplicate",
        "n_hit",
    )
    if name == "mixing":
        result = result.filter([bool(text) for text in result["text"].to_pylist()])
    assert_rows_equal(
        result.select(["doc_id", *passthrough]),
        [(n, *passthrough) for n in EXPECTED_IDS_BY_STAGE[name]],
    )


@pytest.mark.parametrize("name", [*OPERATORS, *EXPECTED_IDS_BY_STAGE])
def test_empty_input_returns_no_rows_with_same_columns(on_no_rows, on_odd_rows, name):
    result = on_no_rows[name].result()
    expected_schema = on_odd_rows[name].result().schema
    assert (result.num_rows, result.schema.names) == (0, expected_schema.names)


@pytest.mark.parametrize(
    "job",
    [jobs.balanced_shards, jobs.line_dedup, jobs.quality_verdicts, jobs.source_mix],
)
def test_dataframe_only_operators_have_no_python_in_physical_plans(
    spark, monkeypatch, job
):
    captured_dfs = []
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(job(spark, sample_dir("sf0.001")))
    assert len(captured_dfs) > 1
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian", "".join(map(physical_plan, captured_dfs))
    )


def test_very_long_text_passes_through_every_stage_unchanged(spark):
    rows = [(1, random_text(1, 300_000), "web"), (2, TEXT, "web")]
    docs = create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir("sf0.001")))
        assert_rows_equal(docs.select("doc_id", "text", "source"), rows)


def test_pipeline_end_to_end_on_sample_corpus(spark):
    sf_dir, rows = sample_dir("sf0.01"), sample_documents()
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_table_rows(sf_dir, "benchmark")
    ]
    rows = [row for row in rows if not brute_force.quality_measures(row["text"])[-1]]
    canonical_indices = set(
        brute_force.near_duplicate_classes([row["text"] for row in rows])
    )
    rows = [rows[index] for index in sorted(canonical_indices)]
    overlaps = brute_force.contamination(
        [row["text"] for row in rows], benchmark_items, 13
    )
    clean_rows = [
        tuple(row.values()) for row, overlap in zip(rows, overlaps) if not overlap[-1]
    ]

    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*rows[0], "size", "shard", "slot"]
    schema = result.select(*rows[0]).schema.toDDL()
    mixed = collect_rows(
        corpus_pipeline.mix(spark, create_literal_df(spark, clean_rows, schema), sf_dir)
    )
    assert len(set(mixed)) < min(len(mixed), len(clean_rows))
    assert 0.4 < sum(prev < curr for prev, curr in pairwise(mixed)) / len(mixed) < 0.6
    assert sum(prev == curr for prev, curr in pairwise(mixed)) < 5
    assignments = brute_force.shard_assignments([row[1] for row in mixed], 16)
    assert_rows_equal(
        result,
        [
            (*row, *assignment)
            for row, assignment in zip(mixed, assignments, strict=True)
        ],
    )
