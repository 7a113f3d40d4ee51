"""Tests for batching small tables and files to amortize per-item overhead."""

from unittest.mock import Mock

import pyarrow as pa
from pyarrow import fs

from tests.support import collect_rows
from yearweave.operators import balance
from yearweave.sources import objects, table_folders

SCHEMA = pa.schema({"entry": pa.string(), "text": pa.string(), "problem": pa.string()})


def read_text_batches(tmp_path, sizes: list[int]) -> list[pa.RecordBatch]:
    """Return the batches a task emits for tables of these sizes. Size 0 simulates a read error."""

    def read_stub(file_system, root, size):
        if not size:
            raise FileNotFoundError
        yield {"text": ["x" * size]}

    input_batch = pa.record_batch(
        {"entry": [str(n) for n in range(len(sizes))], "size": sizes}
    )
    return list(
        table_folders._run_step(tmp_path.as_uri(), read_stub, SCHEMA, [input_batch])
    )


def test_small_tables_and_read_errors_share_one_batch(tmp_path):
    (batch,) = read_text_batches(tmp_path, [1, 0, 2])
    expected = [("0", "x", None), ("1", None, "FileNotFoundError()"), ("2", "xx", None)]
    assert collect_rows(pa.Table.from_batches([batch])) == expected


def test_batches_are_bounded_by_row_count_and_byte_size(tmp_path):
    assert list(map(len, read_text_batches(tmp_path, [1] * 2_500))) == [
        1_000,
        1_000,
        500,
    ]
    assert list(map(len, read_text_batches(tmp_path, [1, 2**22, 2**22, 1]))) == [
        2,
        1,
        1,
    ]


def test_staging_directory_is_created_once(tmp_path):
    file_system = Mock(wraps=fs.LocalFileSystem())
    for name in "abc":
        objects._put_object(
            file_system, str(tmp_path), f"public/{name}", [name.encode()]
        )
    created_dirs = [call.args[0] for call in file_system.create_dir.call_args_list]
    assert created_dirs.count(f"{tmp_path}/_drafts") == 1
    assert [file.read_text() for file in sorted(tmp_path.glob("*/*"))] == [
        "a",
        "b",
        "c",
    ]


def test_partition_count_scales_with_known_input_sizes(spark):
    rows_per_task = balance.FILE_BYTES_PER_TASK // 8
    large_df = spark.range(20 * rows_per_task)
    unknown_size_df = spark.range(1).rdd.toDF("id long")
    min_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        balance.estimate_partition_count(spark.range(1), unknown_size_df)
        == min_partitions
    )
    assert balance.estimate_partition_count(large_df, large_df, unknown_size_df) == 40
