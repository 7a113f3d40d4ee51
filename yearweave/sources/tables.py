"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearweave.schema import TABLE_SCHEMAS


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in an input directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema, if any, to avoid a schema inference job."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_panel_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the column metadata for the panel dataset."""
    return read_table(spark, data_dir, "column_meta").filter("dataset = 'panel'")


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its columns and types against the declared schema."""
    df = spark.read.parquet(get_table_path(data_dir, name))
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"Table {name} has the wrong layout: {'; '.join(mismatches)}")
    return df.select(expected_schema.names)
