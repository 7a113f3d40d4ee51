"""Publish many catalog entries with different schemas in one batch.

Entries are keyed by `entry`, a hash of channel, namespace and dataset, because the names may be too
long for a folder name. All rows share one schema, with the values in an array. One job writes each
artifact to the partitions `entry=<digest>/part=<number>`, and all artifacts are committed together.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.csv_text import csv_header, format_csv_record
from yearweave.functions.json_text import json_double, json_string
from yearweave.functions.numbers import format_fixed
from yearweave.operators import archive as archived
from yearweave.operators.balance import estimate_partition_count, top_n_per_key
from yearweave.operators.catalog import ENTRY_KEY_COLUMNS
from yearweave.operators.codebook import build_codebook, override_metadata
from yearweave.operators.layout import earliest_value
from yearweave.operators.ordering import with_row_number
from yearweave.schema import CODEBOOK_FIELDS, ID_COLUMNS, KEY_COLUMNS, LEADING_COLUMNS
from yearweave.sources import csv_files, json_files, objects
from yearweave.sources.store import Store
from yearweave.sources.table_folders import load_tables
from yearweave.workspace import materialize, run_concurrently

COUNTRIES_PER_PART = 500


class CatalogContent(NamedTuple):
    """The DataFrames to publish, each keyed by `entry`."""

    entries: DataFrame
    """All selected entries, with `release_id`, `status`, `header`, and any read error in `problem`."""
    records: DataFrame
    """`line_no`, the ID columns, and `cells`: the values of the columns named in `indicators`."""
    metadata: DataFrame


def load_from_archive(
    latest_df: DataFrame, archive: DataFrame, column_meta: DataFrame
) -> CatalogContent:
    """Load each entry from the latest archived release at or before the entry's version."""
    header = F.col("header")
    column_name = F.col("column_name")
    headers_df = archive.select(
        "release_id", csv_header(F.col("data_csv")).alias("header")
    )
    selected_df = _with_release_id(_with_entry_key(latest_df), archive)
    selected_df = materialize(selected_df.join(headers_df, "release_id", "left"))
    columns_df = selected_df.select(
        "entry", "dataset", F.explode(header).alias("column_name")
    )
    metadata = materialize(columns_df.join(column_meta, ["dataset", "column_name"]))

    has_valid_columns = (
        (F.slice(header, 1, len(ID_COLUMNS)) == F.lit(list(ID_COLUMNS)))
        & (F.size(F.array_except(F.lit(list(LEADING_COLUMNS)), header)) == 0)
        & (F.col("n_described") == F.size(header))
    )
    schema_status = F.when(has_valid_columns, "published").otherwise("bad_columns")
    status = F.when(header.isNull(), "no_content").otherwise(schema_status)
    counts_df = metadata.groupBy("entry").agg(
        F.count_distinct(column_name).alias("n_described")
    )
    entries_df = materialize(
        selected_df.join(counts_df, "entry", "left").withColumn("status", status)
    )

    valid_df = entries_df.filter("status = 'published'").select("entry", "release_id")
    files_df = archive.join(valid_df, "release_id").select("entry", "data_csv")
    records_df = archived.parse_typed_records(files_df).filter("status = 'ok'")
    entries_df = entries_df.withColumn("problem", F.lit(None).cast("string"))
    return CatalogContent(
        entries_df, records_df, metadata.join(valid_df, "entry", "left_semi")
    )


def load_from_folder(latest_df: DataFrame, catalog_dir: str) -> CatalogContent:
    """Load each entry from its path under `catalog_dir`, expecting a table with column metadata."""
    latest_df = materialize(_with_entry_key(latest_df))
    loaded = load_tables(latest_df, catalog_dir)
    schema_status = F.when(F.col("is_panel"), "published").otherwise("bad_columns")
    status = F.when(F.col("problem").isNotNull(), "no_content").otherwise(schema_status)
    entries_df = latest_df.join(loaded.outcomes, "entry").withColumns(
        {"release_id": F.lit(None).cast("long"), "status": status}
    )
    return CatalogContent(entries_df, loaded.records, loaded.metadata)


def publish(content: CatalogContent, store: Store) -> None:
    """Overwrite the store's three artifacts and its `index` of entries."""
    countries = materialize(_serialize_countries(content.records))
    valid_df = content.entries.filter("status = 'published'").select("entry", "header")
    # The right join gives an empty entry one row with a null country, so it still gets its files.
    numbered_df = with_row_number(countries, ["country"], ["entry"]).join(
        valid_df, "entry", "right"
    )
    row_index = F.zeroifnull(F.col("position") - 1)
    header = F.when(
        row_index % COUNTRIES_PER_PART == 0,
        format_csv_record(_sort_column_names(F.col("header"))),
    )
    data_df = numbered_df.withColumn("part", F.floor(row_index / COUNTRIES_PER_PART))
    artifact_dfs = {
        "data_csv": data_df.withColumn("value", F.concat_ws("\n", header, "lines")),
        "data_json": data_df.withColumn("value", F.col("document")),
        "codebook_csv": _serialize_codebooks(content.metadata, countries),
    }
    writers = {name: partial(_write_parts, df) for name, df in artifact_dfs.items()}
    run_concurrently(
        store.spark,
        *(partial(store.write_files, *writer) for writer in writers.items()),
    )
    source_path = F.col("path").alias("source_path")
    result_columns = "release_id", "status", "problem"
    store.replace(
        "index",
        content.entries.select(
            "entry", *ENTRY_KEY_COLUMNS, source_path, *result_columns
        ),
    )
    store.commit()


def describe_entries(store: Store) -> DataFrame:
    """Return every entry in the index, with the column names and counts from its data files."""
    is_data_row = F.col("at") > 0
    fields = F.col("fields")
    counts_df = (
        read_records(store, "data_csv")
        .groupBy("entry")
        .agg(
            F.first(F.when(~is_data_row, fields), ignorenulls=True).alias(
                "column_names"
            ),
            F.count_if(is_data_row).alias("records"),
            F.count_distinct(F.when(is_data_row, fields[0])).alias("countries"),
            F.zeroifnull(
                F.sum(F.when(is_data_row, csv_files.count_filled(fields)))
            ).alias("filled_cells"),
        )
    )
    return store.read("index").join(counts_df, "entry", "left").drop("entry", "problem")


def read_files(
    store: Store, artifact: str, entries_df: DataFrame | None = None
) -> DataFrame:
    """Read the `content` of an artifact's files, with one row per `entry` and `part`.

    If `entries_df` is given, only those entries' files are read, and its other columns are kept.
    """
    if entries_df is None:
        entries_df = store.read("index").filter("status = 'published'").select("entry")
    folders_df = entries_df.withColumn("folder", F.concat(F.lit("entry="), "entry"))
    files_df = objects.fetch_folders(folders_df, *store.parts(artifact))
    part = F.regexp_extract("stored_key", r"^entry=\w+/part=(\d+)/[^/]+$", 1).cast(
        "long"
    )
    return files_df.select(*entries_df.columns, part.alias("part"), "content")


def read_records(store: Store, artifact: str) -> DataFrame:
    """Parse each record of a CSV artifact into `fields`. Each part's header row has `at` = 0."""
    return csv_files.split_parts(read_files(store, artifact), "content")


def _with_entry_key(entries_df: DataFrame) -> DataFrame:
    return entries_df.withColumn(
        "entry", F.sha2(F.to_json(F.array(*ENTRY_KEY_COLUMNS)), 256)
    )


def _with_release_id(entries_df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add the `release_id` as of each entry's version, forward-filled within each dataset."""
    join_keys = ["dataset", "version"]
    versions_df = archive.select(*join_keys, "release_id").union(
        entries_df.select(*join_keys, F.lit(None))
    )
    as_of_release_id = F.last(F.max("release_id"), ignorenulls=True)
    as_of_release_id = as_of_release_id.over(
        Window.partitionBy("dataset").orderBy("version")
    )
    timeline_df = versions_df.groupBy(*join_keys).agg(
        as_of_release_id.alias("release_id")
    )
    return entries_df.join(timeline_df, join_keys, "left")


def _sort_column_names(names: Column) -> Column:
    leading = F.lit(list(LEADING_COLUMNS))
    return F.concat(leading, F.sort_array(F.array_except(names, leading)))


def _serialize_countries(records_df: DataFrame) -> DataFrame:
    """Return the CSV `lines`, JSON `document` and `latest_year` for each entry and country."""

    def to_sortable_cell(name: Column, value: Column) -> Column:
        sort_keys = [
            (name != leading).alias(leading)
            for leading in LEADING_COLUMNS[len(ID_COLUMNS) :]
        ]
        return F.struct(*sort_keys, name.alias("name"), value.alias("value"))

    def format_value(cell: Column, default_formatter) -> Column:
        is_integer_population = (cell["name"] == "population") & (
            cell["value"] % 1 == 0
        )
        integer_text = F.when(
            is_integer_population, cell["value"].try_cast("bigint").cast("string")
        )
        return F.coalesce(integer_text, default_formatter(cell["value"]))

    def format_json_field(cell: Column) -> Column:
        return F.concat(
            json_string(cell["name"]), F.lit(":"), format_value(cell, json_double)
        )

    cells = F.sort_array(F.zip_with("indicators", "cells", to_sortable_cell))
    csv_ids = format_csv_record(
        F.array("country", F.col("year").cast("string"), "iso_code")
    )
    csv_values = F.array_join(
        F.transform("cells", lambda cell: format_value(cell, format_fixed)), ",", ""
    )
    json_fields = F.concat_ws(
        ",",
        F.concat(F.lit('{"year":'), "year"),
        F.transform("cells", format_json_field),
    )
    serialized_df = (
        records_df.filter(F.col("country").isNotNull())
        .withColumn("cells", cells)
        .select(
            "entry",
            "line_no",
            *ID_COLUMNS,
            F.concat_ws(",", csv_ids, csv_values).alias("line"),
            F.concat(json_fields, F.lit("}")).alias("record"),
        )
    )
    deduplicated_df = top_n_per_key(serialized_df, ["entry", *KEY_COLUMNS], ["line_no"])
    sorted_rows = F.sort_array(F.collect_list(F.struct("year", "line", "record")))
    nested_df = deduplicated_df.groupBy("entry", "country").agg(
        earliest_value("iso_code"), sorted_rows.alias("rows")
    )
    document = json_files.document(
        F.col("country"), F.col("iso_code"), F.col("rows.record")
    )
    return nested_df.select(
        "entry",
        "country",
        F.col("rows.line").alias("lines"),
        document.alias("document"),
        F.array_max("rows.year").alias("latest_year"),
    )


def _serialize_codebooks(metadata: DataFrame, countries: DataFrame) -> DataFrame:
    latest_years_df = countries.groupBy("entry").agg(
        F.max("latest_year").alias("latest_year")
    )
    enriched_df = metadata.join(latest_years_df, "entry", "left").withColumn(
        "dataset", F.col("entry")
    )
    header = F.when(F.col("position") == 1, ",".join(["column", *CODEBOOK_FIELDS[1:]]))
    return build_codebook(override_metadata(enriched_df, F.col("latest_year"))).select(
        F.col("dataset").alias("entry"),
        F.lit(0).alias("part"),
        "position",
        F.concat_ws("\n", header, format_csv_record(F.array(*CODEBOOK_FIELDS))).alias(
            "value"
        ),
    )


def _write_parts(texts: DataFrame, folder: str) -> None:
    """Write parts to their final paths from tasks; Spark's writer moves them serially on the driver."""
    lines = F.sort_array(F.collect_list(F.struct("position", "value")))["value"]
    content = F.concat(F.array_join(lines, "\n", ""), F.lit("\n")).alias("content")
    key = F.format_string("entry=%s/part=%07d/part-00000.txt", "entry", "part").alias(
        "object_key"
    )
    repartitioned_df = texts.repartition(
        estimate_partition_count(texts), "entry", "part"
    )
    parts_df = repartitioned_df.groupBy("entry", "part").agg(content)
    objects.deliver(parts_df.select(key, "content"), folder).write.mode("append").save(
        format="noop"
    )
