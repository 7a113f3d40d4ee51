"""Parse archived exports from a table that stores each file's full contents in a column.

The CSV functions pass through all other archive columns, such as `release_id`.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearweave.functions.columns import evaluate_once
from yearweave.functions.csv_text import (
    csv_fields,
    csv_header,
    csv_lines,
    csv_records,
    drop_first,
)
from yearweave.functions.json_text import (
    NUMBER_TYPES,
    json_number,
    json_type,
    object_members,
)
from yearweave.functions.text import null_if_empty
from yearweave.operators.balance import spread
from yearweave.schema import CODEBOOK_FIELDS, ID_COLUMNS
from yearweave.workspace import materialize

_MISSING_VALUES = ("", "NaN")
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_YEAR_PATTERN = r"\A-?[0-9]{1,5}\z"

_JSON_ENTRY_SCHEMA = "struct<iso_code:variant,data:array<map<string,variant>>>"

_JSON_CHUNK_SCHEMA = pa.schema(
    {
        "release_id": pa.int64(),
        "fault": pa.string(),
        "country": pa.string(),
        "records_before": pa.int32(),
        "entry": pa.string(),
    }
)

_LINES_PER_BLOCK = 500
_CHUNKS_PER_BATCH = 256


def parse_csv_records(archive: DataFrame) -> DataFrame:
    """Parse `data_csv` into records with `line_no`, `line`, `fields` and the file's `indicators`.

    `fields` is null if the quoting is malformed or the field count differs from the header's.
    `indicators` lists the column names after the ID columns, with null for any repeat of a name.
    """
    passthrough_columns = archive.drop("data_csv").columns
    text, lines = F.col("data_csv"), F.col("lines")
    files_df = archive.select(
        "*", evaluate_once(csv_header(text)).alias("header")
    ).select(
        *passthrough_columns,
        F.size("header").alias("width"),
        _mask_duplicate_names(_value_fields(F.col("header"))).alias("indicators"),
        evaluate_once(drop_first(csv_lines(text))).alias("lines"),
    )
    # Split large files into blocks so that multiple tasks can parse one file in parallel.
    offsets = F.sequence(F.lit(0), F.size(lines), F.lit(_LINES_PER_BLOCK))
    line_blocks = F.transform(
        offsets, lambda offset: F.slice(lines, offset + 1, _LINES_PER_BLOCK)
    )
    blocks_df = files_df.select(
        "*", F.posexplode(line_blocks).alias("block", "block_lines")
    ).drop("lines")
    return (
        spread(blocks_df)
        .select("*", F.posexplode("block_lines").alias("in_block", "line"))
        .select("*", evaluate_once(csv_fields(F.col("line"))).alias("fields"))
        .select(
            *passthrough_columns,
            (F.col("block") * _LINES_PER_BLOCK + F.col("in_block") + 1).alias(
                "line_no"
            ),
            "line",
            F.when(F.size("fields") == F.col("width"), F.col("fields")).alias("fields"),
            "indicators",
        )
    )


def parse_valid_records(archive: DataFrame) -> DataFrame:
    """Return the well-formed `data_csv` records with their `country` and an `empty` flag."""
    fields = F.col("fields")
    is_empty = F.forall(
        _value_fields(fields), lambda field: field.isin(*_MISSING_VALUES)
    )
    valid_df = parse_csv_records(archive).where(fields.isNotNull())
    return valid_df.withColumns({"country": F.get(fields, 0), "empty": is_empty})


def parse_typed_records(archive: DataFrame) -> DataFrame:
    """Return each `data_csv` record with a validation `status`, and typed fields if it is `ok`."""
    fields = F.col("fields")
    country, year, iso_code = (F.get(fields, index) for index in range(len(ID_COLUMNS)))
    is_numeric = F.forall(
        _value_fields(fields),
        lambda field: field.isin(*_MISSING_VALUES) | field.rlike(_DECIMAL_PATTERN),
    )
    status = (
        F.when(fields.isNull(), "bad_shape")
        .when(year.isNull() | ~year.rlike(_YEAR_PATTERN), "bad_year")
        .when(~is_numeric, "bad_number")
        .otherwise("ok")
    )
    typed_columns = {
        "country": null_if_empty(country),
        "year": year.try_cast("int"),
        "iso_code": null_if_empty(iso_code),
        "cells": F.transform(
            _value_fields(fields),
            lambda field: F.when(
                ~field.isin(*_MISSING_VALUES), field.try_cast("double")
            ),
        ),
    }
    is_ok = F.col("status") == "ok"
    return (
        parse_csv_records(archive)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_ok, value) for name, value in typed_columns.items()}
        )
        .drop("fields")
    )


def parse_csv_cells(archive: DataFrame) -> DataFrame:
    """Parse `data_csv` into `country`, `year`, `record_no` and a `cells` map of decimal values."""
    fields = F.col("fields")
    year = F.get(fields, 1)

    def parse_cell(name: Column, field: Column) -> Column:
        value = F.when(
            name.isNotNull() & field.rlike(_DECIMAL_PATTERN), field.try_cast("double")
        )
        return F.struct(name.alias("name"), value.alias("value"))

    cells = F.filter(
        F.zip_with("indicators", _value_fields(fields), parse_cell),
        lambda entry: entry["value"].isNotNull(),
    )
    return (
        parse_valid_records(archive)
        .where(year.rlike(_INTEGER_PATTERN))
        .select(
            *archive.drop("data_csv").columns,
            "country",
            year.try_cast("bigint").alias("year"),
            F.col("line_no").alias("record_no"),
            F.map_from_entries(cells).alias("cells"),
        )
    )


def parse_codebook_entries(archive: DataFrame) -> DataFrame:
    """Parse `codebook_csv` into entries with a `position` and four non-null string columns."""
    records = drop_first(csv_records(F.col("codebook_csv")))
    text_columns = [
        F.coalesce(F.get("fields", index), F.lit("")).alias(name)
        for index, name in enumerate(CODEBOOK_FIELDS)
    ]
    return (
        spread(archive)
        .select("*", F.posexplode(records).alias("index", "record"))
        .select("*", evaluate_once(csv_fields(F.col("record"))).alias("fields"))
        .select(
            *archive.drop("codebook_csv").columns,
            (F.col("index") + 1).alias("position"),
            *text_columns,
        )
    )


def extract_column_names(archive: DataFrame) -> DataFrame:
    """Return each release's `data_columns` and `codebook_columns` name arrays, in file order."""
    entries = drop_first(csv_records(F.col("codebook_csv")))
    codebook_columns = F.transform(entries, lambda record: F.get(csv_fields(record), 0))
    column_lists = F.struct(
        csv_header(F.col("data_csv")).alias("data_columns"),
        codebook_columns.alias("codebook_columns"),
    )
    parsed_df = archive.select("release_id", evaluate_once(column_lists).alias("lists"))
    return parsed_df.select("release_id", "lists.*")


def split_json_by_country(archive: DataFrame) -> DataFrame:
    """Split each `data_json` into one materialized row per `country` for parallel parsing.

    Every release also gets one status row with a null `entry`. Its `fault` is `no_json`, `bad_json`
    for anything other than a single complete object, or null. Spark's built-in parsers cannot do
    this split: they limit document size, reject duplicate keys or conflate strings and numbers.
    """
    documents_df = spread(archive.select("release_id", "data_json"))
    return materialize(
        documents_df.mapInArrow(_split_documents, from_arrow_schema(_JSON_CHUNK_SCHEMA))
    )


def find_json_errors(chunks_df: DataFrame) -> DataFrame:
    """Return releases with a `fault`, using `bad_shape` for objects violating the export schema."""
    bad_shape_df = _parse_json_entries(chunks_df).where(
        ~_is_valid_entry(F.col("entry"))
    )
    parse_errors_df = chunks_df.where(F.col("fault").isNotNull()).select(
        "release_id", "fault"
    )
    return parse_errors_df.union(
        bad_shape_df.select("release_id", F.lit("bad_shape")).distinct()
    )


def parse_json_cells(chunks_df: DataFrame) -> DataFrame:
    """Parse JSON into `country`, `iso_code`, `year`, `record_no` and a `cells` map of numbers.

    If a document repeats a country key, `record_no` continues from that country's earlier records.
    """
    numeric_values = F.transform_values("record", lambda _, value: json_number(value))
    cells = F.map_filter(
        numeric_values, lambda name, value: (name != "year") & value.isNotNull()
    )
    year = F.col("record")["year"]
    return (
        _parse_json_entries(chunks_df)
        .select("*", F.posexplode("entry.data").alias("index", "record"))
        .select(
            "release_id",
            "country",
            F.col("entry.iso_code").cast("string").alias("iso_code"),
            F.when(json_number(year) % 1 == 0, year.try_cast("bigint")).alias("year"),
            (F.col("records_before") + F.col("index") + 1).alias("record_no"),
            cells.alias("cells"),
        )
    )


def _split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        (release_id, *chunk)
        for batch in batches
        for release_id, text in zip(
            batch["release_id"].tolist(), batch["data_json"], strict=True
        )
        for chunk in _split_document(text.as_py())
    )
    while batch_rows := list(islice(chunks, _CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(batch_rows, pa.struct(_JSON_CHUNK_SCHEMA))
        )


def _split_document(text: str | None) -> list[tuple]:
    if text is None:
        return [("no_json", None, None, None)]
    chunks = [(None, None, None, None)]
    record_counts = Counter()
    try:
        for country, entry, raw_json in object_members(text):
            # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
            chunks.append(
                (
                    None,
                    country.encode(errors="replace"),
                    record_counts[country],
                    raw_json,
                )
            )
            if isinstance(entry, dict) and isinstance(entry.get("data"), list):
                record_counts[country] += len(entry["data"])
    except (ValueError, RecursionError):
        return [("bad_json", None, None, None)]
    return chunks


def _parse_json_entries(chunks_df: DataFrame) -> DataFrame:
    parsed_entry = evaluate_once(F.try_parse_json("entry").try_cast(_JSON_ENTRY_SCHEMA))
    return spread(chunks_df.where(F.col("entry").isNotNull())).withColumn(
        "entry", parsed_entry
    )


def _value_fields(fields: Column) -> Column:
    return drop_first(fields, len(ID_COLUMNS))


def _mask_duplicate_names(names: Column) -> Column:
    def null_if_duplicate(name: Column, index: Column) -> Column:
        return F.when(F.array_position(names, name) == index + 1, name)

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    return F.when(has_duplicates, F.transform(names, null_if_duplicate)).otherwise(
        names
    )


def _is_valid_entry(entry: Column) -> Column:
    is_valid_iso_code = json_type(entry["iso_code"]).isin("STRING", "VOID")
    return is_valid_iso_code & F.forall(entry["data"], _is_valid_record).eqNullSafe(
        True
    )


def _is_valid_record(record: Column) -> Column:
    def is_number_or_null(value: Column) -> Column:
        return json_type(value).isin(*NUMBER_TYPES, "VOID")

    year = record["year"]
    is_valid_year = (json_type(year) == "BIGINT") & year.try_cast("int").isNotNull()
    return is_valid_year & F.forall(F.map_values(record), is_number_or_null)
