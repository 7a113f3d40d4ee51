"""Test that aggregations over large feeds use bounded task sizes without changing the results."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, make_observation, collect_rows
from yearweave.cli import JOBS
from yearweave.operators import balance

GROUPING_JOBS = [
    "harmonize_names",
    "merge_sources",
    "approx_value_quantiles",
    "revision_impact",
    "refresh_panel",
    "carbon_to_co2",
    "values_as_of",
    "revision_history",
    "stream_daily_intake",
    "ingest_observations",
]


def lower_task_size_limits(monkeypatch) -> None:
    monkeypatch.setattr(balance, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(balance, "_PROBED_SHARE", 0.5)


@pytest.mark.parametrize("n_rows", [600, 2_400])
def test_partition_size_is_bounded_with_skewed_key(spark, monkeypatch, n_rows):
    lower_task_size_limits(monkeypatch)
    key = F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    skewed_df = spark.range(n_rows, numPartitions=24).select(key)

    def count_per_partition(df):
        return df.groupBy(F.spark_partition_id()).count()

    sizes = [
        size
        for _, size in collect_rows(
            balance.reduce_by_key(skewed_df, ["key"], count_per_partition)
        )
    ]
    assert sum(sizes) == n_rows and max(sizes) <= balance.ROWS_PER_TASK


@pytest.mark.parametrize("job", GROUPING_JOBS)
def test_large_feed_uses_more_partitions_with_same_result(
    spark, tables, monkeypatch, job
):
    rows = [
        make_observation(
            entity=f"P{n % 70}", year=n % 3, version=f"202{n % 4}", value=float(n % 11)
        )
        for n in range(1_800)
    ]
    data_dir = tables(
        observations=[*rows, *rows[:50], make_observation(entity=None), *rows[:1] * 300]
    )
    expected = JOBS[job](spark, data_dir).toArrow()

    df_class = type(spark.range(0))
    partition_counts = []

    def spy_on(method):
        return lambda df, first_arg, *keys: partition_counts.append(
            first_arg
        ) or method(df, first_arg, *keys)

    lower_task_size_limits(monkeypatch)
    for method_name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            df_class, method_name, spy_on(getattr(df_class, method_name))
        )
    assert_tables_equal(JOBS[job](spark, data_dir), expected)
    assert max(partition_counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))
