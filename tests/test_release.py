"""Tests for published release files, as external consumers read them from disk."""

import csv
import json
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, collect_rows, settings, read_table_rows
from yearweave import cli
from yearweave.operators.layout import normalize_missing
from yearweave.plans.release import jobs
from yearweave.schema import LEADING_COLUMNS, MEASURES
from yearweave.sources import described, files
from yearweave.sources.store import Store
from yearweave.sources.tables import read_panel_metadata, read_table
from yearweave.workspace import create_literal_df

COLUMNS = [*LEADING_COLUMNS, *MEASURES]
CATALOG_ENTRY = dict(
    zip(("channel", "namespace", "dataset"), jobs.PANEL_ENTRY), tier="remote", path="p"
)


def metadata(names) -> list[dict]:
    return [
        {"column_id": i, "dataset": "panel", "column_name": n}
        for i, n in enumerate(names)
    ]


def part_files(folder: str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


@pytest.fixture
def release_input(tables):
    """Return a factory for an input directory with a valid one-row panel and optional overrides."""

    def build(co2: float | None = 1.0, **overrides) -> str:
        panel = [{"country": "Arden", "year": 2000, "co2": co2}]
        defaults = {
            "panel": panel,
            "column_meta": metadata(COLUMNS),
            "catalog_index": [CATALOG_ENTRY],
        }
        return tables(**defaults | overrides)

    return build


def test_json_export_preserves_values_exactly(spark, data_dir):
    panel = sorted(
        read_table_rows(data_dir, "panel"), key=itemgetter("country", "year")
    )
    actual = sorted(
        collect_rows(jobs.export_panel_json(spark, data_dir)), key=itemgetter(1)
    )
    countries = enumerate(groupby(panel, itemgetter("country")), start=1)
    for (*summary, document), (position, (country, rows)) in zip(
        actual, countries, strict=True
    ):
        rows = list(rows)
        fields = ("year", *COLUMNS[3:])
        records = [
            [(name, row[name]) for name in fields if pd.notna(row[name])]
            for row in rows
        ]
        iso_code = rows[0]["iso_code"]
        entry = [("iso_code", iso_code)] * (iso_code is not None) + [("data", records)]
        assert json.loads(document, object_pairs_hook=list) == [(country, entry)]
        years = [row["year"] for row in rows]
        value_count = sum(len(r) - 1 for r in records)
        assert summary == [country, position, iso_code, years, value_count]


@pytest.mark.parametrize(
    "flaw",
    [
        {"catalog_index": [CATALOG_ENTRY | {"tier": "local", "version": "2024-01-01"}]},
        {"column_meta": metadata(COLUMNS[:-1])},
        {"column_meta": metadata(COLUMNS[1:])},
        {"column_meta": metadata([*COLUMNS, "spare", "spare too"])},
    ],
    ids=["no entry", "undescribed column", "undescribed key", "spare entries"],
)
def test_invalid_release_writes_nothing(spark, release_input, tmp_path, flaw):
    assert jobs.publish_release(spark, release_input(**flaw), str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


def test_nonstandard_column_names_are_published_and_fail_validation(
    spark, release_input, tmp_path
):
    schema = "country string, year int, iso_code string, population long, gdp double"
    special_columns = '`a.b` double, `Tick``ed` float, `x, "y"\n` long'
    row = ("Arden", 2000, None, None, None, 0.5, 1.5, 2)
    panel = create_literal_df(spark, [row], f"{schema}, {special_columns}")
    metadata_df = read_panel_metadata(
        spark, release_input(column_meta=metadata(panel.columns))
    )
    described.write_table(panel, metadata_df, f"{tmp_path}/table")
    manifest = jobs.publish_table_with_metadata(
        spark, f"{tmp_path}/table", str(tmp_path)
    )

    assert [row[2] for row in collect_rows(manifest)] == [3, 3, None, 3, None]
    failed_checks = jobs.validate_published(spark, str(tmp_path)).where("NOT passed")
    assert_rows_equal(
        failed_checks, [("no_whitespace", 1, False), ("lower_case", 1, False)]
    )


@pytest.mark.parametrize(
    "export",
    [jobs.export_panel_csv, jobs.export_panel_json, jobs.export_panel_codebook],
)
def test_exports_are_independent_of_file_and_partition_size(spark, awkward_dir, export):
    baseline = collect_rows(export(spark, awkward_dir))
    for overrides in (
        {"spark.sql.files.maxRecordsPerFile": 2},
        {"spark.sql.files.maxPartitionBytes": 3_000},
    ):
        with settings(spark, overrides):
            assert_rows_equal(export(spark, awkward_dir), baseline)


def test_table_metadata_round_trips(spark, awkward_dir, tmp_path):
    metadata_df = read_panel_metadata(spark, awkward_dir).where("column_name != 'co2'")
    described.write_table(
        read_table(spark, awkward_dir, "panel"), metadata_df, f"{tmp_path}/t"
    )
    df, loaded_metadata = described.load_table_with_metadata(spark, f"{tmp_path}/t")
    expected = [
        *collect_rows(metadata_df.drop("column_id", "dataset")),
        ("co2", *[None] * 6),
    ]
    assert_rows_equal(loaded_metadata.drop("position"), expected)
    assert normalize_missing(df).schema == df.schema


def test_uploads_overwrite_objects_and_prevent_path_traversal(spark, tables, tmp_path):
    def upload(*releases: tuple) -> dict[str, bytes]:
        fields = ("release_id", "dataset", "version", "data_csv", "data_json")
        archive = tables(
            release_archive=[dict(zip(fields, release)) for release in releases]
        )
        jobs.upload_releases(spark, archive, str(tmp_path / "public"))
        paths = filter(Path.is_file, tmp_path.rglob("*"))
        return {
            str(file.relative_to(tmp_path / "public")): file.read_bytes()
            for file in paths
        }

    old = (2, "steel", "2020", "old", "{")
    new = (1, "steel", "2021", "né\r\n", "")
    assert upload(old) == {"data/steel/data.csv": b"old", "data/steel/data.json": b"{"}
    expected = {"data/steel/data.csv": "né\r\n".encode(), "data/steel/data.json": b""}
    assert upload(old, new) == upload(old, new) == expected

    invalid_releases = [
        (3, "../..", "2020", "climbs", None),
        (4, "x" * 300, "2020", "long", None),
    ]
    uploaded = upload(*invalid_releases, (5, "steel", "2022", "newest", None))
    exceptions = Store(spark, f"{tmp_path}/public/report").read("exceptions").collect()
    assert {
        (row.object_key, row.state, uploaded[row.stored_key]) for row in exceptions
    } == {
        ("data/../../data.csv", "diverted", b"climbs"),
        (f"data/{'x' * 300}/data.csv", "diverted", b"long"),
        ("data/steel/data.json", "stale", b""),
    }


def test_executor_uri_rejects_local_paths_on_cluster(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        files.get_executor_uri(spark, f"{shared_dir}/a b")
        == f"file://{shared_dir}/a%20b"
    )
    with pytest.raises(ValueError, match="local to each machine"):
        files.get_executor_uri(spark, str(tmp_path))


def test_cli_publishes_and_validates_release(spark, release_input, tmp_path):
    release_dir = f"{tmp_path}/release"
    assert cli.main(["publish_release", release_input(), "--output", release_dir]) == 0
    # The release must stay readable after another job writes to the same directory.
    assert (
        cli.main(["export_panel_json", release_input(), "--output", release_dir]) == 0
    )
    assert (
        cli.main(["validate_published", release_dir, "--save", f"{tmp_path}/checks"])
        == 0
    )
    assert pq.read_table(tmp_path / "checks")["passed"].to_pylist() == [True] * 5


def test_cli_exits_nonzero_on_failure(spark, release_input, tmp_path):
    assert cli.main(["publish_release", release_input(catalog_index=[])]) == 1
    assert cli.main(["validate_release", release_input(co2=None)]) == 1
    with pytest.raises(SystemExit):
        cli.main(["top_emitters", release_input(), "--output", f"{tmp_path}/unused"])
