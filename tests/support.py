"""Shared test helpers for building small input tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from yearweave.schema import MEASURES, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

SCHEMAS = TABLE_SCHEMAS | {
    "panel": ", ".join(
        ["country string", "year int"]
        + [f"{name} double" for name in (*reversed(MEASURES), "gdp")]
        + ["population bigint", "iso_code string"]
    )
}

_id_counter = count(1)


def sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs.

    Disables automatic broadcast joins and partition coalescing, shrinks file splits and
    Arrow batches, and lowers the row limit above which groups are sliced.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.files.maxPartitionBytes": 6_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, overrides), patch(
        "yearweave.operators.ordering.MAX_GROUP_ROWS", 3
    ):
        yield


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to the folder as Parquet. Tables not provided are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_observation(**overrides) -> dict:
    """Build a valid provider observation with a unique id and the given field overrides."""
    return {
        "obs_id": next(_id_counter),
        "provider": "carbon_ledger",
        "version": "2023-01-01",
        "entity": "Arden",
        "year": 2000,
        "measure": "co2",
        "unit": "MtCO2",
        "value": 1.0,
        "sent_at": datetime(2023, 6, 1, 12, tzinfo=UTC),
    } | overrides


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with the input tables in data_dir registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving row order."""
    return list(
        zip(*(column.to_pylist() for column in _as_arrow(table).columns), strict=True)
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(row, expected_row), f"found {row}, expected {expected_row}"
    extra = actual_rows[len(expected_rows) :]
    missing = expected_rows[len(actual_rows) :]
    assert not extra and not missing, f"extra rows {extra[:3]}, lost rows {missing[:3]}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _as_arrow(actual)
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema, strict=True):
        assert (
            field.type.id == expected_field.type.id
        ), f"{field} is not {expected_field.type}"
    assert_rows_equal(actual, collect_rows(expected))


def physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of Spark jobs it triggers."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(cell)
        for cell in row
        if cell is not None and not isinstance(cell, (float, list))
    ]
    return exact_values, [
        f"{cell + 0.0:.6e}" if isinstance(cell, float) else repr(cell) for cell in row
    ]


def _is_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
