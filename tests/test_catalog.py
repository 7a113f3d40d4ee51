"""Test publishing arbitrary datasets from a catalog."""

import json
from pathlib import Path

from tests.support import assert_rows_equal, collect_rows, sample_dir, read_table_rows
from tests.test_archive import ArchivedRelease
from yearweave import cli
from yearweave.plans.release import catalog_entries, jobs
from yearweave.schema import LEADING_COLUMNS
from yearweave.sources import described
from yearweave.sources.store import Store
from yearweave.sources.tables import read_table
from yearweave.workspace import create_literal_df

COLUMNS = [*LEADING_COLUMNS, "a,b"]


def entry(dataset: str, version: str | None = "2021", channel: str = "garden") -> dict:
    key_fields = {"channel": channel, "namespace": "ore", "dataset": dataset}
    return key_fields | {
        "tier": "remote",
        "version": version,
        "path": f"{channel}/{dataset}",
    }


def metadata(*datasets: str) -> list[dict]:
    return [
        {"dataset": d, "column_name": n, "title": "T\nwo"}
        for d in datasets
        for n in COLUMNS
    ]


def read_published_parts(
    spark, output_dir: Path, artifact: str
) -> dict[str, list[str]]:
    """Return the contents of an artifact's part files, keyed by dataset."""
    store = Store(spark, f"{output_dir}/catalog")
    dataset_by_entry = dict(
        collect_rows(store.read("index").select("entry", "dataset"))
    )
    return {
        dataset_by_entry[folder.name.removeprefix("entry=")]: [
            part.read_text() for part in sorted(folder.glob("part=*/part-*"))
        ]
        for folder in Path(store.parts(artifact)[0]).glob("entry=*")
    }


def test_publishes_valid_entries_and_reports_invalid_entries(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog_entries, "COUNTRIES_PER_PART", 1)
    header = 'country,year,iso_code,"a,b",gdp,population'
    lines = ['"B, C",2,,0.0625,,', "A,2,NEW,,NaN,7.000", "A,1,,1,2,3"]
    lines += ["A,1,,9,9,9", ",1,,1,1,1", "x"]
    releases = [
        ("steel", "2020", "\r\n".join([header, *lines])),
        ("steel", "2022", "too new"),
        ("bare", "2021", header),
        ("tin", "2021", f"{header},undescribed"),
        ("zinc", "2021", f"{header},gdp"),
    ]
    data_dir = tables(
        catalog_index=[
            *map(entry, ("steel", "bare", "tin", "zinc")),
            entry("steel", None, "wild"),
        ],
        column_meta=metadata("steel", "bare", "tin", "zinc"),
        release_archive=[
            dict(
                zip(("dataset", "version", "data_csv"), release), release_id=release_id
            )
            for release_id, release in enumerate(releases)
        ],
    )
    report_df = jobs.publish_catalog(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        report_df.drop("channel", "namespace", "dataset"),
        [
            ("garden/steel", 0, "published", COLUMNS, 3, 2, 5),
            ("garden/bare", 2, "published", COLUMNS, 0, 0, 0),
            ("garden/tin", 3, "bad_columns", *[None] * 4),
            ("garden/zinc", 4, "bad_columns", *[None] * 4),
            ("wild/steel", None, "no_content", *[None] * 4),
        ],
    )
    output_header = 'country,year,iso_code,population,gdp,"a,b"\n'
    assert read_published_parts(spark, tmp_path, "data_csv") == {
        "steel": [
            f"{output_header}A,1,,3,2.000,1.000\nA,2,NEW,7,,\n",
            f'{output_header}"B, C",2,,,,0.062\n',
        ],
        "bare": [output_header],
    }
    records = [
        {"year": 1, "population": 3, "gdp": 2, "a,b": 1},
        {"year": 2, "population": 7},
    ]
    assert list(
        map(json.loads, read_published_parts(spark, tmp_path, "data_json")["steel"])
    ) == [
        {"A": {"data": records}},
        {"B, C": {"data": [{"year": 2, "a,b": 0.0625}]}},
    ]
    (codebook,) = read_published_parts(spark, tmp_path, "codebook_csv")["steel"]
    assert codebook.startswith(
        "column,description,unit,source\ncountry,Country - Geographic"
    )
    assert (
        codebook.endswith('"a,b","T\nwo",,\n') and "Publisher - Regions (2)" in codebook
    )


def test_loads_selected_entries_from_catalog_paths(spark, tables, tmp_path):
    index = [*map(entry, ("steel", "tin", "lost")), entry("steel", channel="wild")]
    data_dir = tables(catalog_index=index, column_meta=metadata("steel"))
    schema = "country string, year int, iso_code string, population long, gdp double"
    for dataset, extra_column in (("steel", "`a,b`"), ("tin", "undescribed")):
        df = create_literal_df(
            spark,
            [("A\nB", 1, "AAA", 3, None, 0.5)],
            f"{schema}, {extra_column} double",
        )
        folder = f"{tmp_path}/files/garden/{dataset}"
        described.write_table(df, read_table(spark, data_dir, "column_meta"), folder)

    options = [
        "--channel",
        "garden",
        "--catalog",
        f"{tmp_path}/files",
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(
            ["publish_catalog", data_dir, *options, "--save", f"{tmp_path}/report"]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report").select(
            "dataset", "status", "filled_cells"
        ),
        [
            ("steel", "published", 2),
            ("tin", "bad_columns", None),
            ("lost", "no_content", None),
        ],
    )
    expected = 'country,year,iso_code,population,gdp,"a,b"\n"A\nB",1,AAA,3,,0.500\n'
    assert read_published_parts(spark, tmp_path, "data_csv") == {"steel": [expected]}


def test_sample_catalog_report_matches_reference(spark):
    data_dir = sample_dir("sf0.01")
    exports = sorted(
        map(ArchivedRelease, read_table_rows(data_dir, "release_archive")),
        key=lambda e: e.order,
    )
    documented = {
        (row["dataset"], row["column_name"])
        for row in read_table_rows(data_dir, "column_meta")
    }

    def get_expected_result(dataset: str, version: str | None) -> tuple:
        eligible = [
            e
            for e in exports
            if e.dataset == dataset and version and e.order[1] <= version
        ]
        if not eligible:
            return None, "no_content", *[None] * 4
        export, header = eligible[-1], eligible[-1].header
        columns = [*LEADING_COLUMNS, *sorted(set(header) - set(LEADING_COLUMNS))]
        is_documented = all((dataset, name) in documented for name in header)
        if (
            header[:3] != columns[:3]
            or sorted(header) != sorted(columns)
            or not is_documented
        ):
            return export.id, "bad_columns", *[None] * 4
        valid_rows = [
            export.fields(line) for line in export.lines if export.status(line) == "ok"
        ]
        rows = {
            (row[0], int(row[1])): row[3:] for row in reversed(valid_rows) if row[0]
        }
        filled_cells = sum(
            field not in ("", "NaN") for row in rows.values() for field in row
        )
        return (
            export.id,
            "published",
            columns,
            len(rows),
            len({key[0] for key in rows}),
            filled_cells,
        )

    latest_entries = collect_rows(jobs.resolve_latest_versions(spark, data_dir))
    expected = [
        (*key, path, *get_expected_result(key[2], version))
        for *key, _, version, path in latest_entries
    ]
    assert {row[5] for row in expected} == {"published", "bad_columns", "no_content"}
    assert_rows_equal(jobs.publish_catalog(spark, data_dir), expected)
