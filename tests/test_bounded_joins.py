"""Test that joins of large tables use bounded task sizes without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, collect_rows
from yearweave.operators import balance
from yearweave.operators.observations import harmonize_names, upsert_cells


@pytest.mark.parametrize("n_rows", [2_000, 6_000])
def test_alias_lookup_has_bounded_partition_size(
    spark, monkeypatch, as_if_large, n_rows
):
    monkeypatch.setattr(balance, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(balance, "_PROBED_SHARE", 0.5)
    name = F.format_string("P%d", "id")
    observations_df = spark.range(n_rows).select(name.alias("entity"))
    aliases_df = spark.range(0, n_rows, 2).select(name, F.lower(name))
    harmonized_df = harmonize_names(
        observations_df, aliases_df.toDF("raw_name", "standard_name")
    )

    countries, partition_ids = zip(
        *collect_rows(harmonized_df.select("country", F.spark_partition_id()))
    )
    assert sorted(countries) == sorted(f"{'pP'[n % 2]}{n}" for n in range(n_rows))
    assert max(Counter(partition_ids).values()) <= 1.5 * balance.ROWS_PER_TASK
    assert physical_plan(harmonized_df).count("Exchange") == 2


@pytest.mark.parametrize("n_rows", [2_000, 6_000])
def test_upsert_has_bounded_partition_size(spark, monkeypatch, n_rows):
    # Spark estimates the size of a range at 8 bytes per row.
    monkeypatch.setattr(balance, "FILE_BYTES_PER_TASK", 8 * 200)
    key_exprs = "concat('P', id % 7) AS country", "id AS year"
    panel_df = spark.range(n_rows).selectExpr(
        *key_exprs, "1D AS co2", "'kept' AS action"
    )
    updates_df = spark.range(5, n_rows + 7).selectExpr(*key_exprs, "2D AS co2")
    merged = collect_rows(
        upsert_cells(panel_df, updates_df).select(
            "action", "co2", F.spark_partition_id()
        )
    )

    expected = {("kept", 1.0): 5, ("updated", 2.0): n_rows - 5, ("inserted", 2.0): 7}
    assert Counter(row[:2] for row in merged) == expected
    assert max(Counter(row[2] for row in merged).values()) <= 200
