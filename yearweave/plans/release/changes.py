"""Deliver a panel incrementally, so that a correction uploads only the few parts it affects."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from yearweave.functions.csv_text import format_csv_record
from yearweave.operators.chunking import assign_content_defined_parts
from yearweave.operators.layout import sort_column_names
from yearweave.plans.release import addresses, artifacts
from yearweave.sources import files
from yearweave.workspace import create_literal_df, materialize

# The first delivery sets the part size to this fraction of the CSV size, clamped to these limits.
_PART_SIZE_FRACTION = 1 / 64
_MIN_PART_BYTES = 32 * 2**10
_MAX_PART_BYTES = 16 * 2**20


def deliver_changed_parts(
    panel_df: DataFrame, destination: str, address: str, part_bytes: int | None = None
) -> DataFrame:
    """Deliver the panel's CSV and JSON to `address`, uploading only new parts.

    A country is never split across parts, and each CSV part has a header. The manifest stores the
    maximum part size, `part_bytes`, for later deliveries to reuse; a new size rechunks all parts.

    Returns, per `artifact`, the `records`, `filled_cells` and `total_bytes` now visible to readers,
    and the `sent_bytes` that had to be uploaded.
    """
    columns = sort_column_names(panel_df.columns)
    countries_df = materialize(_serialize_by_country(panel_df, columns))
    part_bytes = part_bytes or _get_target_part_bytes(
        countries_df, f"{destination}/{address}"
    )
    chunked_df = countries_df.join(
        assign_content_defined_parts(countries_df, "country", part_bytes), "country"
    )
    # Always include the first part, so that an empty panel still gets a header.
    first_part_df = create_literal_df(panel_df.sparkSession, [(0,)], "part long")
    chunked_df = chunked_df.unionByName(first_part_df, allowMissingColumns=True)

    sorted_countries = F.sort_array(
        F.collect_list(F.struct("country", *addresses.EXTENSIONS))
    )
    header = F.concat(format_csv_record(F.lit(columns)), F.lit("\n"))
    contents_df = chunked_df.groupBy("part").agg(
        F.concat(header, F.array_join(sorted_countries["data_csv"], "")).alias(
            "data_csv"
        ),
        F.array_join(sorted_countries["data_json"], "").alias("data_json"),
    )
    parts_df = contents_df.unpivot("part", None, "artifact", "content").withColumn(
        "address", F.lit(address)
    )
    delivery = addresses.deliver_parts(parts_df, destination, part_bytes=part_bytes)
    summary_df = addresses.summarize_listed_files(delivery.addresses, destination)
    return summary_df.join(delivery.sent, ["address", "artifact"]).drop("address")


def _serialize_by_country(panel_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each `country` with its CSV and JSON text, and the byte `size` of the larger one."""
    numeric_columns = {
        field.name
        for field in panel_df.schema
        if isinstance(field.dataType, NumericType)
    }

    def format_field(row: Column, name: str) -> Column:
        # Numbers never need quoting, so skip the check for special characters.
        text = row[name].cast("string")
        return (
            F.coalesce(text, F.lit(""))
            if name in numeric_columns
            else format_csv_record(F.array(text))
        )

    def format_line(row: Column) -> Column:
        return F.concat_ws(",", *(format_field(row, name) for name in columns))

    serialized_df = artifacts.render_countries(panel_df).select(
        F.col("texts")[0]["country"].alias("country"),
        F.concat(
            F.array_join(F.transform("texts", format_line), "\n"), F.lit("\n")
        ).alias("data_csv"),
        F.concat("document", F.lit("\n")).alias("data_json"),
    )
    return serialized_df.withColumn(
        "size", F.greatest(*map(F.octet_length, addresses.EXTENSIONS))
    )


def _get_target_part_bytes(countries_df: DataFrame, manifest_path: str) -> int:
    spark = countries_df.sparkSession
    if files.exists(spark, manifest_path):
        if stored_part_bytes := json.loads(files.read_text(spark, manifest_path)).get(
            "part_bytes"
        ):
            return stored_part_bytes
    total_bytes = countries_df.agg(F.sum(F.octet_length("data_csv"))).first()[0] or 0
    return min(
        max(int(total_bytes * _PART_SIZE_FRACTION), _MIN_PART_BYTES), _MAX_PART_BYTES
    )
