"""Test content-defined chunking and incremental delivery of changed parts."""

import hashlib
import json
import random
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, sample_dir
from yearweave import cli
from yearweave.operators.chunking import assign_content_defined_parts
from yearweave.plans.release import changes, jobs
from yearweave.plans.release.delivery import CURRENT_POINTER_PATH
from yearweave.sources import objects
from yearweave.sources.tables import read_table
from yearweave.workspace import create_literal_df


def read_verified_files(
    destination: Path, pointer_path: str = CURRENT_POINTER_PATH
) -> dict[str, list[bytes]]:
    """Read each artifact's files via the pointer file, verifying sizes and checksums."""
    artifacts = json.loads((destination / pointer_path).read_text())["artifacts"]
    for file in (file for files in artifacts.values() for file in files):
        content = file["content"] = (destination / file["key"]).read_bytes()
        assert file["size_bytes"] == len(content)
        assert file["sha256"] == hashlib.sha256(content).hexdigest()
    return {
        name: [file["content"] for file in files] for name, files in artifacts.items()
    }


def data_file_mtimes(destination: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in destination.glob("data/**/data_*/*")
    }


@pytest.mark.parametrize("max_bytes", [1, 90, 700, 10**6])
def test_chunking_matches_recursive_split_at_min_hash(spark, as_if_large, max_bytes):
    sizes = random.Random(1).choices([1, 7, 30, 90, 2_000], [9, 9, 9, 2, 1], k=400)
    keys = [f"place {i:03d}" for i in range(len(sizes))]
    records_df = create_literal_df(spark, zip(keys, sizes), "name string, size long")
    hash_by_key = dict(collect_rows(records_df.select("name", F.xxhash64("name"))))
    offsets = list(accumulate(sizes, initial=0))

    def split(start: int, stop: int) -> list[int]:
        if stop - start == 1 or offsets[stop] - offsets[start] <= max_bytes:
            return [offsets[start]] * (stop - start)
        boundary = min(
            range(start + 1, stop), key=lambda index: hash_by_key[keys[index]]
        )
        return split(start, boundary) + split(boundary, stop)

    actual = dict(
        collect_rows(assign_content_defined_parts(records_df, "name", max_bytes))
    )
    assert actual == dict(zip(keys, split(0, len(keys))))


def test_concatenated_parts_match_full_exports(spark, data_dir, tmp_path):
    assert cli.main(["deliver_panel", data_dir, "--destination", str(tmp_path)]) == 0
    parts = read_verified_files(tmp_path)
    csv_rows = sorted(collect_rows(jobs.export_panel_csv(spark, data_dir)))
    header, *lines = (f"{line}\n".encode() for _, line in csv_rows)
    assert all(part.startswith(header) for part in parts["data_csv"])
    assert b"".join(
        part.removeprefix(header) for part in parts["data_csv"]
    ) == b"".join(lines)
    documents_df = jobs.export_panel_json(spark, data_dir).select(
        "position", "document"
    )
    expected = "".join(
        f"{document}\n" for _, document in sorted(collect_rows(documents_df))
    )
    assert b"".join(parts["data_json"]).decode() == expected


def test_removing_one_country_uploads_bounded_bytes(spark, tmp_path):
    panel_df = read_table(spark, sample_dir("sf0.01"), "panel")
    part_bytes = 20_000
    countries = sorted(
        name for (name,) in collect_rows(panel_df.select("country").distinct())
    )
    filtered_df = panel_df.filter(F.col("country") != countries[len(countries) // 2])
    first_run = changes.deliver_changed_parts(
        panel_df, str(tmp_path), CURRENT_POINTER_PATH, part_bytes
    ).collect()
    assert all(row.sent_bytes == row.total_bytes > 10 * part_bytes for row in first_run)

    before = data_file_mtimes(tmp_path)
    second_run = changes.deliver_changed_parts(
        filtered_df.repartition(3), str(tmp_path), CURRENT_POINTER_PATH
    ).collect()
    assert all(row.sent_bytes <= 4 * part_bytes for row in second_run)
    after = data_file_mtimes(tmp_path)
    assert before.items() <= after.items()
    written_bytes = sum(file.stat().st_size for file in after.keys() - before.keys())
    assert written_bytes == sum(row.sent_bytes for row in second_run)
    assert {row.artifact: row.records for row in second_run} == {
        "data_csv": filtered_df.count(),
        "data_json": len(countries) - 1,
    }
    third_run = changes.deliver_changed_parts(
        panel_df, str(tmp_path), CURRENT_POINTER_PATH
    ).collect()
    assert sorted(row[:] for row in third_run) == sorted(
        (*row[:-1], 0) for row in first_run
    )


def test_interrupted_delivery_keeps_previous_release_readable(
    spark, tables, tmp_path, monkeypatch
):
    old_dir, new_dir = (
        tables(panel=[{"country": "Arden", "year": 1, "co2": co2}])
        for co2 in (1.0, 2.0)
    )
    jobs.deliver_panel(spark, old_dir, str(tmp_path))
    before = read_verified_files(tmp_path)
    original_deliver = objects.deliver

    def fail_before_pointer_update(rows, destination, replace=True):
        if replace:
            raise InterruptedError
        return original_deliver(rows, destination, replace)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(objects, "deliver", fail_before_pointer_update)
        jobs.deliver_panel(spark, new_dir, str(tmp_path))
    assert read_verified_files(tmp_path) == before
    resumed_df = jobs.deliver_panel(spark, new_dir, str(tmp_path))
    assert (
        collect_rows(resumed_df.select("records", "filled_cells", "sent_bytes"))
        == [(1, 1, 0)] * 2
    )
    assert b"2.000" in read_verified_files(tmp_path)["data_csv"][0]
