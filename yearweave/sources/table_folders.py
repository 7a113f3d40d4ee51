"""Bulk-load Parquet tables that carry column metadata and have different schemas.

Spark's reader supports one schema per scan and infers it on the driver, so loading a catalog would
launch jobs for every table. Instead, tables, files and row groups are represented as rows and
distributed across tasks. The number of jobs is constant, and large tables are read in parallel.
"""

import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearweave.operators.balance import lookup
from yearweave.schema import COLUMN_METADATA_SCHEMA, ID_COLUMNS, LEADING_COLUMNS
from yearweave.sources.described import METADATA_KEY
from yearweave.sources.files import get_executor_file_system, get_executor_uri
from yearweave.workspace import materialize

# The Parquet footer key that holds Spark's table schema, and the subset of that schema to parse.
SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_FIELDS_SCHEMA = (
    f"fields array<struct<name: string, metadata: struct<{METADATA_KEY}: string>>>"
)

_FILE_SCHEMA = "file string, file_no long"
_FOOTER_SCHEMA = f"{_FILE_SCHEMA}, stored_schema string, row_groups int"
_RECORD_SCHEMA = (
    "line_no long, country string, year int, iso_code string, "
    "indicators array<string>, cells array<double>"
)

_ROW_BITS = 40
_CELLS_PER_BATCH = 2**18

# Passing a batch to Spark costs as much as reading a small table, so small batches are combined.
_BYTES_PER_BATCH, _PIECES_PER_BATCH = 2**22, 1_000

# Backoff before each read retry. Dropped connections and corrupt pages both raise OSError, so only
# persistent errors are reported as a problem with the table.
_RETRY_DELAYS_SECONDS = (0.1, 1.0)

# A read step takes a file system, the root and a row's fields, and yields batches as column dicts.
_ReadStep = Callable[..., Iterator[dict]]


class LoadedTables(NamedTuple):
    """The result of `load_tables`. The `entry` column identifies each row's source table."""

    outcomes: DataFrame
    """Each table's `header`, `is_panel` flag, and error message (`problem`) if it is unreadable."""
    records: DataFrame
    """`line_no`, the ID columns, and parallel arrays of names (`indicators`) and values (`cells`)."""
    metadata: DataFrame
    """The column metadata for each `column_name`."""


def load_tables(tables: DataFrame, root: str) -> LoadedTables:
    """Load each `entry`'s table from its `path`, a file or directory under `root`.

    A table is a panel if it has the leading columns and metadata for every column. Only fully
    readable panels produce records and metadata. A missing table, a path that escapes `root`, a
    corrupt file or a schema mismatch between files is reported in that table's `problem` column and
    does not affect other tables. Interrupted reads are resumed. NaN is converted to null, and rows
    with a null year are dropped.
    """
    run_on_executors = partial(
        _run_on_executors, get_executor_uri(tables.sparkSession, root)
    )
    files = run_on_executors(_list_files, tables.select("entry", "path"), _FILE_SCHEMA)
    footers = run_on_executors(_read_footer, _filter_valid_rows(files), _FOOTER_SCHEMA)

    schemas = materialize(_get_table_schemas(_filter_valid_rows(footers)))
    row_group = F.explode(F.sequence(F.lit(0), F.col("row_groups") - 1)).alias(
        "row_group"
    )
    panel_files = footers.where("row_groups > 0").join(
        schemas.where("is_panel"), "entry", "left_semi"
    )
    records = run_on_executors(
        _read_row_group,
        panel_files.select("entry", "file", "file_no", row_group),
        _RECORD_SCHEMA,
    )

    errors = schemas.select("entry", "problem")
    for step_df in (files, footers, records):
        errors = errors.union(
            step_df.where("problem IS NOT NULL").select("entry", "problem")
        )
    errors = errors.groupBy("entry").agg(F.min("problem").alias("problem"))
    outcomes = materialize(errors.join(schemas.drop("problem"), "entry", "left"))

    loaded_panels = _filter_valid_rows(outcomes).where("is_panel")
    column_metadata = F.from_json(
        F.col("metadata")[METADATA_KEY], COLUMN_METADATA_SCHEMA
    )
    columns_df = loaded_panels.select("entry", F.inline("fields")).withColumn(
        "stored", column_metadata
    )
    # Only panels were read, and the set of failed panels is usually small enough to broadcast.
    failed_panels = materialize(
        outcomes.where("is_panel AND problem IS NOT NULL").select("entry")
    )
    return LoadedTables(
        outcomes.select(
            "entry", F.col("fields.name").alias("header"), "is_panel", "problem"
        ),
        lookup(
            _filter_valid_rows(records).dropna(subset="year"),
            failed_panels,
            ["entry"],
            "left_anti",
        ),
        columns_df.select("entry", F.col("name").alias("column_name"), "stored.*"),
    )


def read_with_retries(read_fn: Callable[[], Iterator[dict]]) -> Iterator[dict]:
    """Yield each batch of a deterministic read exactly once, retrying on transient I/O errors."""
    n_yielded = 0
    for delay in _RETRY_DELAYS_SECONDS:
        try:
            for batch in islice(read_fn(), n_yielded, None):
                yield batch
                n_yielded += 1
            return
        except FileNotFoundError:
            raise
        except OSError:
            time.sleep(delay)
    yield from islice(read_fn(), n_yielded, None)


def _filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.where("problem IS NULL").drop("problem")


def _get_table_schemas(footers: DataFrame) -> DataFrame:
    """Return each table's schema `fields` and `is_panel` flag, reporting schema mismatches."""
    stored_fields = F.coalesce(
        F.from_json("stored_schema", _FIELDS_SCHEMA)["fields"], F.array()
    )
    tables = footers.groupBy("entry").agg(
        F.min(stored_fields).alias("fields"),
        F.when(
            F.min(stored_fields) != F.max(stored_fields), "the files differ in columns"
        ).alias("problem"),
    )
    has_leading_columns = (
        F.size(F.array_except(F.lit(list(LEADING_COLUMNS)), "fields.name")) == 0
    )
    has_metadata = F.forall(
        "fields", lambda field: field["metadata"][METADATA_KEY] != ""
    )
    return tables.withColumn(
        "is_panel", (has_leading_columns & has_metadata).eqNullSafe(True)
    )


def _run_on_executors(
    uri: str, step: _ReadStep, rows: DataFrame, layout: str
) -> DataFrame:
    """Run `step` per row and materialize its output with `entry`. Errors become `problem` rows."""
    schema = StructType.fromDDL(f"entry string, {layout}, problem string")
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    map_fn = partial(_run_step, uri, step, to_arrow_schema(schema))
    return materialize(
        rows.repartition(n_partitions, *rows.columns).mapInArrow(map_fn, schema)
    )


def _run_step(
    uri: str, step: _ReadStep, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for chunk in _pieces(uri, step, schema, batches):
        buffer.append(chunk)
        buffer_bytes += chunk.get_total_buffer_size()
        if buffer_bytes >= _BYTES_PER_BATCH or len(buffer) == _PIECES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pieces(
    uri: str, step: _ReadStep, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_executor_file_system(uri)
    for row in (row for batch in batches for row in batch.to_pylist()):
        entry = row.pop("entry")
        try:
            for columns in read_with_retries(partial(step, file_system, root, **row)):
                n_rows = len(next(iter(columns.values())))
                extra_columns = {
                    "entry": [entry] * n_rows,
                    "problem": pa.nulls(n_rows, pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns | extra_columns, schema)
        except (OSError, pa.ArrowException) as error:
            yield pa.RecordBatch.from_pylist(
                [{"entry": entry, "problem": repr(error)}], schema
            )


def _list_files(file_system: fs.FileSystem, root: str, path: str) -> Iterator[dict]:
    if ".." in path.split("/"):
        raise FileNotFoundError(f"{path} does not lie under {root}")
    table_info = file_system.get_file_info(f"{root}/{path}")
    file_infos = (
        [table_info]
        if table_info.is_file
        else file_system.get_file_info(fs.FileSelector(table_info.path))
    )
    files = sorted(
        info.path for info in file_infos if not info.base_name.startswith((".", "_"))
    )
    if not files:
        raise FileNotFoundError(f"{table_info.path} holds no files")
    yield {"file": files, "file_no": np.arange(len(files))}


def _read_footer(
    file_system: fs.FileSystem, root: str, file: str, file_no: int
) -> Iterator[dict]:
    footer = pq.read_metadata(file, filesystem=file_system)
    yield {
        "file": [file],
        "file_no": [file_no],
        "stored_schema": [(footer.metadata or {}).get(SPARK_SCHEMA_KEY)],
        "row_groups": [footer.num_row_groups],
    }


def _read_row_group(
    file_system: fs.FileSystem, root: str, file: str, file_no: int, row_group: int
) -> Iterator[dict]:
    with pq.ParquetFile(file, filesystem=file_system) as reader:
        names = [name for name in reader.schema_arrow.names if name not in ID_COLUMNS]
        row_offset = sum(
            reader.metadata.row_group(i).num_rows for i in range(row_group)
        )
        line_no = (file_no << _ROW_BITS) + row_offset
        batch_size = _CELLS_PER_BATCH // len(names) + 1
        for batch in reader.iter_batches(batch_size, [row_group], use_threads=False):
            values = pa.concat_arrays(
                [_cast_array(batch[name], pa.float64(), False) for name in names]
            )
            cells = values.to_numpy(False).reshape(len(names), len(batch)).T.ravel()
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(names))
            indicators = pa.array(names, pa.string()).take(
                np.arange(len(cells)) % len(names)
            )
            yield {
                "line_no": line_no + np.arange(len(batch)),
                "country": _cast_array(batch["country"], pa.string()),
                "year": _cast_array(batch["year"], pa.int32()),
                "iso_code": _cast_array(batch["iso_code"], pa.string()),
                "indicators": pa.ListArray.from_arrays(offsets, indicators),
                "cells": pa.ListArray.from_arrays(
                    offsets, pa.array(cells, from_pandas=True)
                ),
            }
            line_no += len(batch)


def _cast_array(
    values: pa.Array, data_type: pa.DataType, safe: bool = True
) -> pa.Array:
    return values if values.type == data_type else values.cast(data_type, safe=safe)
