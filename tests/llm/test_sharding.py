"""Tests for assigning documents to contiguous, size-balanced shards."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    edge_case_texts,
    sample_texts,
)
from tests.support import assert_rows_equal, physical_plan, collect_rows, sample_dir
from yearweave.llm import jobs, sharding
from yearweave.llm.corpus import sort_documents
from yearweave.llm.sharding import assign_shards, write_shards
from yearweave.workspace import create_literal_df


def test_shards_by_byte_size_with_duplicates_adjacent_and_null_ids_last(
    spark, tmp_path
):
    rows = [
        (None, "a", None),
        (-5, "ééé.", None),
        (2, "a", None),
        (2, "a", None),
        (3, "b", None),
    ]
    write_shards(
        assign_shards(create_literal_df(spark, rows, DOCUMENTS_SCHEMA), 2),
        f"{tmp_path}/shards",
    )
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "size", "shard", "slot"
    )
    assert_rows_equal(
        written_df,
        [(-5, 8, 0, 0), (2, 2, 1, 0), (2, 2, 1, 1), (3, 2, 1, 2), (None, 2, 1, 3)],
    )


@pytest.mark.parametrize("n_shards", [1, 7, 1000])
def test_edge_cases_match_brute_force_across_range_partitions(
    spark, as_if_large, n_shards
):
    texts = edge_case_texts()
    sharded_df = assign_shards(documents(spark, texts), n_shards)
    assert collect_by_doc_id(
        sharded_df, "size", "shard", "slot"
    ) == brute_force.shard_assignments(texts, n_shards)


def test_single_shard_still_uses_multiple_range_partitions(spark):
    plan = physical_plan(assign_shards(documents(spark, edge_case_texts()), n_shards=1))
    assert "aggregate([16,8,4,2,1]" in plan or "aggregate([8,4,2,1]" in plan


@pytest.fixture
def mostly_repeats(spark):
    """Return a skewed DataFrame of 800 equal-sized documents, 600 of which have doc_id 100."""
    doc_id = (
        F.when(F.col("id").between(100, 699), 100)
        .otherwise(F.col("id"))
        .alias("doc_id")
    )
    return spark.range(0, 800, numPartitions=16).select(
        doc_id, F.lit("same").alias("text")
    )


def max_rows_per_task(df) -> int:
    rows = collect_rows(df.select("*", F.spark_partition_id()))
    return max(Counter(partition_id for *_, partition_id in rows).values())


def test_sharding_spreads_skewed_duplicates_across_partitions(
    mostly_repeats, as_if_large, monkeypatch
):
    monkeypatch.setattr(sharding, "MAX_REPEAT_BYTES", 1_000)
    sharded_df = assign_shards(mostly_repeats, 4).select("doc_id", "shard", "slot")
    ids = [*range(100), *[100] * 600, *range(700, 800)]
    assert_rows_equal(
        sharded_df, [(doc_id, *divmod(rank, 200)) for rank, doc_id in enumerate(ids)]
    )
    assert max_rows_per_task(sharded_df) < 600


def test_sorting_spreads_skewed_duplicates_across_partitions(mostly_repeats):
    sorted_df = sort_documents(mostly_repeats, "doc_id", 8)
    assert collect_rows(sorted_df) == sorted(collect_rows(mostly_repeats))
    assert max_rows_per_task(sorted_df) <= 200


def test_job_matches_brute_force_on_sample_corpus(spark):
    result_df = jobs.balanced_shards(spark, sample_dir("sf0.01"))
    texts = sample_texts()
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == [
        (size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for text, (size, shard, slot) in zip(
            texts, brute_force.shard_assignments(texts, 16), strict=True
        )
    ]


def test_preserves_input_order_across_files_of_different_sizes(spark, tmp_path):
    rows = [(i * 37 % 300, "x" * i, None) for i in range(300)]
    docs_df = create_literal_df(
        spark, rows, "doc_id long, text string, _metadata string"
    )
    docs_df.write.option("maxRecordsPerFile", 3).parquet(f"{tmp_path}/docs")
    assignments = brute_force.shard_assignments([text for _, text, _ in rows], 4)
    for source_df in (docs_df, spark.read.parquet(f"{tmp_path}/docs")):
        sharded_df = assign_shards(source_df, 4, keep_order=True)
        assert_rows_equal(
            sharded_df,
            [
                (*row, *assignment)
                for row, assignment in zip(rows, assignments, strict=True)
            ],
        )
