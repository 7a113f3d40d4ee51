"""Shared Spark helpers for corpus operators: keys, materialization and word expressions."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.operators.balance import lookup, spread
from yearweave.operators.ordering import with_row_number
from yearweave.workspace import materialize

# Word separators: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"\x20\x09-\x0D"

# Arrow batches are copied several times between the JVM and Python, so keep text batches small.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}

# Text processing is expensive, so even a few megabytes justify a separate task.
_BYTES_PER_TASK = 4 * 2**20


class Corpus:
    """Documents with a unique key and their non-text columns packed into a struct.

    `rows` has the columns `doc`, `text` and `rest`. The key `doc` is the `doc_id` if all ids are
    unique and non-null. Otherwise, rows get a surrogate key in document order and are materialized.
    """

    def __init__(self, docs: DataFrame):
        self.columns = docs.columns
        rows = pack_columns(docs)
        invalid_ids = rows.groupBy("doc").count().filter("count > 1 OR doc IS NULL")
        self._is_renumbered = not invalid_ids.isEmpty()
        self.rows = stored(_assign_doc_keys(rows)) if self._is_renumbered else rows

    @property
    def texts(self) -> DataFrame:
        """`doc` and a non-null `text`, in enough partitions to use all cores."""
        return repartition_if_small(
            self.rows.select("doc", text_or_empty().alias("text"))
        )

    def total_bytes(self) -> int:
        """Return the total size of all texts in UTF-8 bytes."""
        return self.rows.select(F.sum(F.octet_length("text"))).first()[0] or 0

    def with_id(self, results: DataFrame, key: str) -> DataFrame:
        """Add `<key>_id`, the original `doc_id` for the document key in the column `key`."""
        if not self._is_renumbered:
            return results.withColumn(f"{key}_id", F.col(key))
        id_mapping = self.rows.select("doc", F.col("rest.doc_id").cast("long")).toDF(
            key, f"{key}_id"
        )
        return lookup(results, id_mapping, [key])

    def restore(self, rows: DataFrame, /, **extra_cols: str | Column) -> DataFrame:
        """Restore the input columns on rows derived from `self.rows`, and add `extra_cols`."""
        return unpack_columns(rows, self.columns, **extra_cols)


def pack_columns(docs: DataFrame, /, **extra_cols: Column) -> DataFrame:
    """Select `doc`, `text` and a `rest` struct, so working columns cannot collide with inputs."""
    other_cols = [column(name) for name in docs.columns if name != "text"]
    return docs.select(
        F.col("doc_id").cast("long").alias("doc"),
        F.col("text").cast("string"),
        F.struct(*other_cols).alias("rest"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_columns(
    rows: DataFrame, columns: list[str], /, **extra_cols: str | Column
) -> DataFrame:
    """Reverse `pack_columns`. An extra column replaces an input column with the same name."""
    original = {
        name: F.col("text") if name == "text" else F.col("rest")[name]
        for name in columns
    }
    normalized = {
        name.lower() if name.lower() in extra_cols else name: c
        for name, c in original.items()
    }
    return rows.select(
        *(
            column(value).alias(name)
            for name, value in (normalized | extra_cols).items()
        )
    )


def join_by_doc(rows: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join results to document rows on `doc`, using a shuffle hash join to avoid sorting texts.

    Results grow with the corpus, so they are never broadcast.
    """
    return rows.join(results.hint("shuffle_hash"), "doc", how)


def sort_documents(
    rows: DataFrame, id_column: str, n_tasks: int | None = None
) -> DataFrame:
    """Sort documents globally by id (nulls last), then by text hash.

    Ties are broken by source partition id so that duplicate rows are spread across tasks.
    """
    sort_keys = F.col(id_column).asc_nulls_last(), F.xxhash64("text"), F.col("origin")
    with_origin = rows.withColumn("origin", F.spark_partition_id())
    partitioned = with_origin.repartitionByRange(
        *([n_tasks] if n_tasks else []), *sort_keys
    )
    return partitioned.sortWithinPartitions(*sort_keys).drop("origin")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small corpus to use all cores. A large corpus is not shuffled."""
    return spread(rows, _BYTES_PER_TASK)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize rows to a table in the shared directory and clean up upstream shuffle files.

    Later steps then survive executor loss, and only one step's shuffle files are on disk at a time.
    """
    with _apply_step_settings(rows.sparkSession):
        return materialize(rows)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens, without normalizing them."""
    return F.array_remove(F.split(text, f"[{WHITESPACE}]"), "")


def index_array(count: Column) -> Column:
    """Return the array `[0, ..., count - 1]`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def constant(value: list | dict, schema: str) -> Column:
    """Build a nested literal that is sent to the JVM in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _assign_doc_keys(rows: DataFrame) -> DataFrame:
    """Set `doc` on packed rows to the row number in document order, regardless of partitioning."""
    tiebreakers = {
        "text_hash": F.xxhash64("text"),
        "rest_hash": F.xxhash64(F.col("rest").cast("string")),
        "origin": F.spark_partition_id(),
    }
    numbered = with_row_number(
        rows.withColumns(tiebreakers), [F.asc_nulls_last("doc"), *tiebreakers]
    )
    return numbered.select(F.col("position").alias("doc"), "text", "rest")


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `_STEP_SETTINGS`. If steps overlap, the first restores the old values."""
    previous = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    changed = [name for name in previous if previous[name] != _STEP_SETTINGS[name]]
    try:
        for name in changed:
            spark.conf.set(name, _STEP_SETTINGS[name])
        yield
    finally:
        for name in changed:
            spark.conf.set(name, previous[name])
