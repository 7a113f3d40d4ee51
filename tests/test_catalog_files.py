"""Test that a catalog's many small files are written, listed and read on the executors."""

import pyarrow as pa

from tests.support import collect_rows
from tests.test_catalog import entry, metadata
from yearweave.plans.release import catalog_delivery, catalog_entries, jobs
from yearweave.sources import objects
from yearweave.sources.store import Store


def test_driver_does_not_move_or_list_part_files(spark, tables, tmp_path):
    csv_text = "country,year,iso_code,population,gdp\nA,1,,3,2.000\n"
    release = {
        "release_id": 0,
        "dataset": "tin",
        "version": "2020",
        "data_csv": csv_text,
    }
    data_dir = tables(
        catalog_index=[entry("tin")],
        column_meta=metadata("tin"),
        release_archive=[release],
    )
    jobs.publish_catalog(spark, data_dir, f"{tmp_path}/an output/")
    files_df = catalog_entries.read_files(
        Store(spark, f"{tmp_path}/an output/catalog"), "data_csv"
    )
    assert collect_rows(files_df.select("part", "content")) == [(0, csv_text.encode())]
    assert not any("/entry=" in file for file in files_df.inputFiles())
    assert not list(tmp_path.glob("*/catalog/data_csv/*/_SUCCESS"))


def test_fetch_batches_small_objects_and_separates_large_objects(tmp_path):
    contents = {f"small {n}": b"%d" % n for n in range(100)}
    contents |= {name: bytes(objects.CHUNK_BYTES) for name in ("large", "as large")}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    requests = [pa.record_batch({"stored_key": list(contents)})]
    batches = list(
        objects._fetch_batches(tmp_path.as_uri(), lambda *args: args[-1:], requests)
    )
    assert list(map(len, batches)) == [101, 1]
    assert dict(collect_rows(pa.Table.from_batches(batches))) == contents


def test_delivery_skips_held_files_and_fetches_others_once(
    spark, tables, tmp_path, monkeypatch, as_if_large
):
    header = "country,year,iso_code,population,gdp"
    files = {"tin": f"{header}\nA,1,,3,2", "zinc": f"{header}\nBurma,1,,3,2"}
    data_dir = tables(
        catalog_index=map(entry, files),
        column_meta=metadata(*files),
        release_archive=[
            {
                "release_id": release_id,
                "dataset": name,
                "version": "2020",
                "data_csv": csv_text,
            }
            for release_id, (name, csv_text) in enumerate(files.items())
        ],
    )
    jobs.publish_catalog(spark, data_dir, str(tmp_path))
    n_fetched = spark.sparkContext.accumulator(0)
    original_fetch = objects.fetch_folders

    def count_rows(batches):
        for batch in batches:
            n_fetched.add(len(batch))
            yield batch

    def fetch_and_count_json(folders, root):
        files_df = original_fetch(folders, root)
        return (
            files_df.mapInArrow(count_rows, files_df.schema)
            if "/data_json/" in root
            else files_df
        )

    monkeypatch.setattr(objects, "fetch_folders", fetch_and_count_json)
    report_df = catalog_delivery.deliver(
        Store(spark, f"{tmp_path}/catalog"), f"{tmp_path}/site"
    )
    outcomes = sorted(collect_rows(report_df.select("dataset", "status", "countries")))
    assert outcomes == [("tin", "delivered", 1), ("zinc", "held", None)]
    assert n_fetched.value == 1
