"""Tests for stored tables: atomic commits, idempotent loads and resumable processing."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    make_arrow_table,
    assert_rows_equal,
    make_observation,
    physical_plan,
    collect_rows,
)
from yearweave.operators.balance import greatest_per_key
from yearweave.plans.feed import ingestion, jobs, running_totals
from yearweave.sources.store import Store, UpsertTable, save_tables
from yearweave.streaming.intake import ARRIVALS
from yearweave.workspace import create_literal_df


def test_commit_is_atomic_across_tables(spark, tmp_path):
    root = str(tmp_path)
    writer = save_tables(spark, root, left=spark.range(1), right=spark.range(1))
    writer.replace("left", spark.range(2))
    writer.append("right", spark.range(2))

    def count_rows() -> list[int]:
        return [Store(spark, root).read(name).count() for name in ("left", "right")]

    assert count_rows() == [1, 1]
    writer.commit()
    assert count_rows() == [2, 3]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit("first")
    with pytest.raises(FileExistsError):
        second.commit("second")
    assert Store(spark, str(tmp_path)).label == "first"


def test_upserts_keep_part_count_logarithmic(spark):
    store = Store(spark)
    table = UpsertTable("newest", lambda df: greatest_per_key(df, ["id"], ["step"]))
    part_counts = []
    for step in range(7):
        table.upsert(store, spark.range(step, step + 2).withColumn("step", F.lit(step)))
        store.commit()
        part_counts.append(len(store.parts("newest")))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3]
    assert_rows_equal(table.read(store), [(key, min(key, 6)) for key in range(8)])


def test_arrival_batches_are_compacted_into_few_parts(spark):
    store = Store(spark)
    day = F.date_from_unix_date(F.col("id").cast("int") * 9)
    for step in range(20):
        ARRIVALS.upsert(
            store, spark.range(step, step + 1, 1, 1).withColumn("sent_day", day)
        )
        store.commit()
        assert len(store.parts(ARRIVALS.name)) <= 4
    assert_rows_equal(
        ARRIVALS.read(store).select("id"), [(step,) for step in range(20)]
    )


def test_ingestion_deduplicates_by_id_and_preserves_values(spark, tables, tmp_path):
    valid = make_observation(value=-0.0)
    invalid = make_observation(unit=None)
    newer = make_observation(version="2024")
    first_load = tables(observations=[valid, invalid, valid, invalid])
    root = str(tmp_path)
    counts = collect_rows(jobs.ingest_observations(spark, first_load, root))
    files = sorted(tmp_path.rglob("*"))

    assert_rows_equal(jobs.ingest_observations(spark, first_load, root), counts)
    assert sorted(tmp_path.rglob("*")) == files

    second_counts = jobs.ingest_observations(
        spark, tables(observations=[valid, newer]), root
    )
    assert_rows_equal(
        second_counts.drop("provider"),
        [("2023-01-01", "accepted", 1), ("2024", "accepted", 1)],
    )
    accepted = ingestion.read_accepted(Store(spark, root))
    edition = accepted.filter(F.col("version") == valid["version"])
    assert_rows_equal(accepted, [tuple(valid.values()), tuple(newer.values())])
    assert_rows_equal(
        ingestion.read_quarantined(Store(spark, root)), [(*invalid.values(), "no_unit")]
    )
    assert str(edition.first().value) == "-0.0"
    assert "DataFilters: []" in physical_plan(edition)


def test_ingestion_rejects_schema_mismatch(spark, tmp_path):
    arrow_table = make_arrow_table("observations", [make_observation()]).drop_columns(
        ["unit", "year"]
    )
    pq.write_table(
        arrow_table.append_column("year", [["2000"]]), tmp_path / "observations.parquet"
    )
    with pytest.raises(ValueError, match="year is string, not int; unit is absent"):
        jobs.ingest_observations(spark, str(tmp_path), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


def test_refresh_panel_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = collect_rows(jobs.refresh_panel(spark, awkward_dir, str(tmp_path)))
    assert {row[-1] for row in first_run} == {"kept", "updated", "inserted"}
    assert_rows_equal(jobs.refresh_panel(spark, awkward_dir, str(tmp_path)), first_run)


def test_running_totals_resume_from_last_committed_edition(spark, tables, tmp_path):
    panel = [
        {"country": country, "year": year, "co2": co2}
        for country, year, co2 in [
            ("Arden", 2000, 1),
            ("Arden", 2001, NAN),
            ("Borin", 2000, 7),
        ]
    ]
    first = make_observation(version="1", year=2002, value=5.0)
    second = make_observation(version="2", year=2001, value=2.0)
    root = str(tmp_path)
    unchanged = [("Arden", 2000, 1.0, None, 1.0), ("Borin", 2000, 7.0, None, 7.0)]

    first_edition_dir = tables(panel=panel, observations=[first])
    with_gap = [("Arden", 2001, None, None, None), ("Arden", 2002, 5.0, None, 6.0)]
    assert_rows_equal(
        jobs.refresh_running_totals(spark, first_edition_dir, root),
        unchanged + with_gap,
    )

    both_editions_dir = tables(panel=panel, observations=[second, first])
    backfilled = unchanged + [
        ("Arden", 2001, 2.0, 1.0, 3.0),
        ("Arden", 2002, 5.0, 3.0, 8.0),
    ]
    assert_rows_equal(
        jobs.refresh_running_totals(spark, both_editions_dir, root), backfilled
    )
    store = Store(spark, f"{root}/running_totals")
    assert (store.number, store.label) == (3, "2")

    replay_df = create_literal_df(
        spark, [("Arden", 2001, 2.0)], "country string, year int, co2 double"
    )
    running_totals.apply_edition(
        store, "2", replay_df.withColumn("obs_id", F.lit(second["obs_id"]))
    )
    assert_rows_equal(running_totals.read(store), backfilled)


def test_running_totals_apply_late_arriving_corrections_and_editions(
    spark, tables, tmp_path
):
    def refresh_totals(*rows: dict):
        data_dir = tables(
            panel=[{"country": "Arden", "year": 2000, "co2": 1}], observations=rows
        )
        totals = jobs.refresh_running_totals(spark, data_dir, str(tmp_path))
        return totals.select("year", "cumulative_co2")

    original = make_observation(version="2", year=2001, value=5.0)
    assert_rows_equal(refresh_totals(original), [(2000, 1.0), (2001, 6.0)])
    correction = make_observation(version="2", year=2001, value=7.0)
    assert_rows_equal(refresh_totals(original, correction), [(2000, 1.0), (2001, 8.0)])
    late_edition = [
        make_observation(version="1", year=year, value=9.0) for year in (2000, 2001)
    ]
    assert_rows_equal(
        refresh_totals(original, correction, *late_edition), [(2000, 9.0), (2001, 16.0)]
    )
