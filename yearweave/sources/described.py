"""Read and write Parquet tables with embedded column metadata: titles, units and origins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearweave.functions.columns import column
from yearweave.schema import COLUMN_METADATA_SCHEMA
from yearweave.workspace import create_literal_df

METADATA_KEY = "description"


def write_table(rows: DataFrame, metadata: DataFrame, folder: str) -> None:
    """Write `rows` as Parquet, embedding each column's `metadata` row, if any, in the schema."""
    metadata_json = F.to_json(
        F.struct(*StructType.fromDDL(COLUMN_METADATA_SCHEMA).names)
    )
    table_metadata_df = metadata.filter(F.col("column_name").isin(rows.columns))
    # Safe to collect: there is at most one row per table column.
    metadata_by_column = dict(
        table_metadata_df.select("column_name", metadata_json).collect()
    )
    annotated_columns = [
        column(name).alias(
            name, metadata={METADATA_KEY: metadata_by_column.get(name, "")}
        )
        for name in rows.columns
    ]
    rows.select(*annotated_columns).write.parquet(folder)


def load_table_with_metadata(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return a table's data and its embedded metadata, with one row and `position` per column."""
    df = spark.read.parquet(folder)
    metadata_rows = [
        (position, field.name, field.metadata.get(METADATA_KEY))
        for position, field in enumerate(df.schema, start=1)
    ]
    metadata_df = create_literal_df(
        spark, metadata_rows, "position int, column_name string, stored string"
    )
    parsed_df = metadata_df.withColumn(
        "stored", F.from_json("stored", COLUMN_METADATA_SCHEMA)
    )
    return df, parsed_df.select("position", "column_name", "stored.*")
