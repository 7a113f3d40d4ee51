"""Read and write ordered text that is split across many files of bounded size.

Lines are numbered within each block (input split), then offset by the line count of all preceding
blocks. No task processes more than one block, regardless of file size.
"""

import re

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from yearweave.functions.csv_text import is_well_quoted
from yearweave.sources.files import Paths
from yearweave.workspace import materialize

# Spark part file names contain the writing task's partition ID and a per-task file counter.
PART_FILE_PATTERN = r"part-(\d+)-[^/]*[-.]c(\d+)\.[a-z0-9.]+$"

_BLOCK_KEYS = ["file", "block"]


class MalformedQuotingError(ValueError):
    """A CSV file has a stray quote, so record boundaries cannot be found by counting quotes."""


def build_bounded_writer(df: DataFrame, max_records: int) -> DataFrameWriter:
    """Return a writer that caps records per file at `max_records`, or a lower session limit."""
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    limit = min(session_limit, max_records) if session_limit > 0 else max_records
    return df.write.option("maxRecordsPerFile", limit)


def file_sort_key(path: str) -> tuple[int, int, str]:
    """Return a key that sorts part files in write order: by partition ID, then file counter."""
    match = re.search(PART_FILE_PATTERN, path)
    return (int(match[1]), int(match[2]), path) if match else (0, 0, path)


def file_sort_columns(file_name: Column) -> list[Column]:
    """Return sort expressions equivalent to `file_sort_key` for a column of file names."""
    return [
        *(
            F.regexp_extract(file_name, PART_FILE_PATTERN, group).try_cast("long")
            for group in (1, 2)
        ),
        file_name,
    ]


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read each `line` with its 1-based `position` across all files."""
    lines = _with_block_offsets(materialize(_scan_lines(spark, directory)), F.lit(True))
    return lines.select(_line_number().alias("position"), "line")


def read_csv_records(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each raw CSV record as `position` and `line`. The header appears once, at position 0.

    Lines are shuffled only if the input has blank lines or multiline fields. In that case, a stray
    quote raises `MalformedQuotingError` before any lines are merged.
    """
    observation = Observation()
    irregular_count = F.count_if(_has_odd_quote_count() | _is_blank()).alias(
        "irregular"
    )
    lines = materialize(_scan_lines(spark, path).observe(observation, irregular_count))
    if observation.get.get("irregular"):
        records = _merge_multiline_records(lines)
    else:
        records = _with_block_offsets(lines, F.lit(True)).withColumn(
            "record", _line_number()
        )
    # A carriage return inside a field is quoted, so a trailing one is part of the line ending.
    return records.filter("record != first_in_file OR record = 1").select(
        (F.col("record") - F.col("files")).alias("position"),
        F.rtrim("line", F.lit("\r")).alias("line"),
    )


def has_multiline_fields(lines: DataFrame) -> bool:
    """Return whether any CSV `line` starts or ends inside a quoted field."""
    return not lines.filter(_has_odd_quote_count()).isEmpty()


def _has_odd_quote_count() -> Column:
    return F.col("line").contains('"') & (F.regexp_count("line", F.lit('"')) % 2 == 1)


def _is_blank() -> Column:
    return F.col("line").isin("", "\r")


def _scan_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read each `line` with its file, block and ordering ID (`place`).

    Materialize the result, because block boundaries can differ between scans.
    """
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def _with_block_offsets(lines: DataFrame, condition: Column) -> DataFrame:
    """Add per-block offsets for numbering the lines that match `condition`.

    `before` counts the matching lines in preceding blocks, and `first_place` is the block's lowest
    `place`. `first_in_file` is the number of the file's first matching line, and `files` is the
    file's 1-based rank.
    """
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(
        F.count_if(condition).alias("own"), F.min("place").alias("first_place")
    )
    # These windows are unpartitioned, but they process only one row per scan task.
    sort_columns = file_sort_columns(F.col("file"))
    offsets = block_stats.select(
        *_BLOCK_KEYS,
        "first_place",
        (
            F.sum("own").over(Window.orderBy(*sort_columns, "block")) - F.col("own")
        ).alias("before"),
        F.dense_rank().over(Window.orderBy(*sort_columns)).alias("files"),
    ).withColumn("first_in_file", F.min("before").over(Window.partitionBy("file")) + 1)
    return lines.join(materialize(offsets), _BLOCK_KEYS)


def _line_number() -> Column:
    return F.col("before") + F.col("place") - F.col("first_place") + 1


def _has_stray_quote() -> Column:
    """Check a single line for stray quotes, after balancing the quotes of multiline fields."""
    starts_record = F.col("opens")
    prefix = F.when(~starts_record, '"')
    suffix = F.when(starts_record == _has_odd_quote_count(), '"')
    return ~is_well_quoted(
        F.concat_ws("", prefix, F.rtrim("line", F.lit("\r")), suffix)
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per `record`. A line after an odd quote count is a continuation."""

    def running_count(condition: Column) -> Column:
        return F.col("before") + F.count_if(condition).over(
            Window.partitionBy(*_BLOCK_KEYS).orderBy("place")
        )

    starts_record = (
        running_count(_has_odd_quote_count()) - _has_odd_quote_count().cast("int")
    ) % 2 == 0
    flagged_df = _with_block_offsets(lines, _has_odd_quote_count()).select(
        *lines.columns, starts_record.alias("opens")
    )
    observation = Observation()
    malformed_file = F.min(F.when(_has_stray_quote(), F.col("file"))).alias("faulty")
    flagged_df = materialize(
        flagged_df.filter(~(F.col("opens") & _is_blank())).observe(
            observation, malformed_file
        )
    )
    if file_path := observation.get.get("faulty"):
        raise MalformedQuotingError(
            f"{file_path} has a quote that neither opens nor closes a field"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))[
        "line"
    ]
    return (
        _with_block_offsets(flagged_df, F.col("opens"))
        .withColumn("record", running_count(F.col("opens")))
        .groupBy("record", "first_in_file", "files")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
