"""Tests for per-partition Bloom filters and duplicate key checks against earlier loads."""

import math
from functools import reduce
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_rows_equal,
    make_observation,
    physical_plan,
    collect_rows,
)
from yearweave import cli
from yearweave.operators import key_filters
from yearweave.plans.quality import jobs, unique_keys
from yearweave.sources.keyed_history import KeyedHistory, merged_runs
from yearweave.sources.store import Store
from yearweave.workspace import create_literal_df, materialize

HISTORY_SCHEMA = "place string, year int, value double"


def make_history(spark, store_dir) -> KeyedHistory:
    return KeyedHistory(
        Store(spark, str(store_dir)), ["place", "year"], ["place"], n_buckets=8
    )


def test_bloom_filters_have_no_false_negatives_and_negligible_false_positives(spark):
    bucket = (F.col("id") % 3).alias("bucket")
    hashes_df = spark.range(200_000).select(
        "id", bucket, F.xxhash64("id").alias("key_hash")
    )
    inserted_df = hashes_df.filter("id < 16000").drop("id")
    filters_df = materialize(
        key_filters.build_bloom_filters(inserted_df.union(inserted_df)).withColumn(
            "load", F.lit(0)
        )
    )
    assert filters_df.count() * 64 <= 2.2 * key_filters.BITS_PER_KEY * 16_000
    hits_df = key_filters.probe_bloom_filters(filters_df, hashes_df.drop("id"), "load")
    assert sorted(collect_rows(hits_df.drop("load"))) == sorted(
        collect_rows(inserted_df)
    )


@pytest.mark.parametrize(
    "bits_per_key, n_parts_read", [(key_filters.BITS_PER_KEY, 2), (0, 16)]
)
def test_lookup_prunes_partitions_and_tolerates_false_positives(
    spark, tmp_path, monkeypatch, bits_per_key, n_parts_read
):
    monkeypatch.setattr(key_filters, "BITS_PER_KEY", bits_per_key)

    def make_rows(years: range) -> list[tuple]:
        return [(f"place {i}", year, 1.0) for i in range(60) for year in years]

    for years in (range(30), range(30, 60)):
        make_history(spark, tmp_path).add(
            create_literal_df(spark, make_rows(years), HISTORY_SCHEMA)
        )
    duplicates = [("place 7", 3, 1.0), ("place 8", 44, 1.0)]
    load_df = create_literal_df(
        spark, make_rows(range(60, 90)) + duplicates * 2, HISTORY_SCHEMA
    )
    matched_df = make_history(spark, tmp_path).rows_sharing_keys(load_df)
    assert_rows_equal(matched_df, duplicates)
    assert sum("/rows/" in file for file in matched_df.inputFiles()) == n_parts_read
    with pytest.raises(ValueError, match="is kept by"):
        KeyedHistory(Store(spark, str(tmp_path)), ["place", "year"], ["year"])


@pytest.mark.parametrize(
    "loads", [[7] * 3_000, range(3_000), range(3_000, 0, -1), [0, 1, 500, 0] * 700]
)
def test_compaction_bounds_run_count_and_write_amplification(loads):
    run_sizes, rows_written = [], 0
    for load_size in loads:
        run_sizes = merged_runs(run_sizes, load_size)
        rows_written += run_sizes[-1]
        assert len(run_sizes) <= 2 + math.log(1 + sum(run_sizes), 4 / 3)
    assert sum(run_sizes) == sum(loads) and rows_written <= math.log2(len(loads)) * sum(
        loads
    )


def test_small_loads_do_not_rewrite_large_run():
    assert reduce(merged_runs, [1] * 100, [10**6]) == [10**6, 64, 16, 16, 4]


def test_lookup_in_compacted_runs_skips_filters_of_other_buckets(spark, tmp_path):
    def make_rows(year: int) -> list[tuple]:
        return [(f"place {i}", year, 1.0) for i in range(30)] + [("place 7", 99, year)]

    for year in range(5):
        make_history(spark, tmp_path).add(
            create_literal_df(spark, make_rows(year), HISTORY_SCHEMA)
        )
    store = Store(spark, str(tmp_path))
    assert len(store.parts("rows")) == len(store.parts("filters")) == 2
    assert store.read("rows").count() == 5 * 31

    # Deliberately corrupt the filters of all other buckets so that reading any of them fails.
    target_bucket = store.read("rows").filter("place = 'place 7'").first().bucket
    for file in tmp_path.glob(f"filters/*/bucket=[!{target_bucket}]/*.parquet"):
        file.write_bytes(b"damaged")
    load_df = create_literal_df(
        spark, [("place 7", year, 0.0) for year in (0, 4, 5, 99)], HISTORY_SCHEMA
    )
    restated_rows = [("place 7", 99, float(year)) for year in range(5)]
    matched_df = make_history(spark, tmp_path).rows_sharing_keys(load_df)
    assert_rows_equal(
        matched_df, [("place 7", 0, 1.0), ("place 7", 4, 1.0), *restated_rows]
    )


def test_named_load_is_idempotent(spark, tables, tmp_path, monkeypatch):
    duplicate_row = make_observation(year=1)
    first_dir = tables(
        observations=[duplicate_row, duplicate_row, make_observation(year=2)]
    )
    second_dir = tables(observations=[make_observation(year=2, value=2.0)])

    def check_load(load_dir: str, load_name: str) -> list[tuple]:
        findings_df = jobs.check_new_load(spark, load_dir, str(tmp_path), load_name)
        return collect_rows(findings_df.select("year", "row_count"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    assert check_load(first_dir, "monday") == [(1, 2)]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "commit", raise_interrupt)
        check_load(second_dir, "tuesday")
    assert (
        check_load(second_dir, "tuesday")
        == check_load(second_dir, "tuesday")
        == [(2, 2)]
    )
    assert check_load(first_dir, "monday") == [(1, 2)]
    assert (
        cli.main(
            ["check_new_load", first_dir, "--output", str(tmp_path), "--load", "monday"]
        )
        == 0
    )
    assert Store(spark, f"{tmp_path}/cell_history").read("rows").count() == 4


def test_incremental_check_matches_full_check(spark, tables, tmp_path):
    aliases = [{"raw_name": "ARDEN", "standard_name": "Arden"}]
    resent_row = make_observation(year=1)
    old_duplicate = make_observation(year=2)
    first_load = [
        resent_row,
        old_duplicate,
        old_duplicate,
        make_observation(year=3, value=0.0),
        make_observation(year=4),
    ]
    second_load = [
        resent_row,
        make_observation(year=3, value=-0.0),
        make_observation(year=3, value=NAN),
        make_observation(year=4, entity="ARDEN", value=2.0),
        make_observation(year=2, version="2024-01-01"),
    ]

    def check_load(observations: list[dict]) -> list[tuple]:
        load_dir = tables(observations=observations, aliases=aliases)
        return sorted(collect_rows(jobs.check_new_load(spark, load_dir, str(tmp_path))))

    first_findings = check_load(first_load)
    second_findings = check_load(second_load)
    assert [(row[3], *row[5:]) for row in first_findings] == [(2, 2, 1, 1, False)]
    assert [(row[3], *row[5:]) for row in second_findings] == [
        (1, 2, 1, 1, False),
        (3, 3, 3, 1, False),
        (4, 2, 2, 2, True),
    ]
    combined_dir = tables(observations=first_load + second_load, aliases=aliases)
    assert_rows_equal(
        jobs.check_unique_key(spark, combined_dir), first_findings + second_findings
    )


def test_bloom_filter_is_compact_and_probe_does_not_explode_rows(spark):
    hashes_df = spark.range(16_000).selectExpr(
        "0 AS bucket", "xxhash64(id) AS key_hash"
    )
    filters_df = materialize(
        key_filters.build_bloom_filters(hashes_df).withColumn("load", F.lit(0))
    )
    assert filters_df.count() * 1024 <= 2.2 * key_filters.BITS_PER_KEY * 16_000
    assert "Generate" not in physical_plan(
        key_filters.probe_bloom_filters(filters_df, hashes_df, "load")
    )


def test_load_is_staged_and_checked_concurrently(spark, tables, tmp_path, monkeypatch):
    start_barrier = Barrier(2, timeout=60)

    def with_barrier(func):
        def wrapper(*args):
            start_barrier.wait()
            return func(*args)

        return wrapper

    monkeypatch.setattr(KeyedHistory, "stage", with_barrier(KeyedHistory.stage))
    monkeypatch.setattr(
        unique_keys, "check_unique_key", with_barrier(unique_keys.check_unique_key)
    )
    findings_df = jobs.check_new_load(
        spark, tables(observations=[make_observation()] * 2), str(tmp_path)
    )
    assert collect_rows(findings_df.select("row_count")) == [(2,)]
