"""Split a corpus into contiguous shards of equal byte size, using DataFrame operations only."""

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.llm.corpus import (
    constant,
    pack_columns,
    stored,
    text_or_empty,
    unpack_columns,
)
from yearweave.sources.ordered_text import file_sort_columns

# Ranges are hash-partitioned across tasks, so several per task are needed to balance the load.
_RANGES_PER_TASK = 2

# Duplicates of a row stay in one task up to this total size. This only affects load balancing.
MAX_REPEAT_BYTES = 64 * 2**20

_KEY_SCHEMA = "struct<no_id: boolean, id: long, tie: long, repeat: long>"
_RANGES_SCHEMA = f"array<struct<first: {_KEY_SCHEMA}, bytes: long, rows: long>>"


def assign_shards(
    docs: DataFrame, n_shards: int = 16, keep_order: bool = False
) -> DataFrame:
    """Assign documents, in order, to shards that are as equal in size as whole documents allow.

    Adds `size` (the text's UTF-8 bytes plus one for a separator, so 1 for null or empty text),
    `shard` and `slot`, the zero-based row number within the shard. A document is assigned to the
    shard containing its middle byte, so one larger than a shard may leave an adjacent shard empty.
    Duplicate rows each get a slot; if there are too many for one task, they get unique keys first.

    With `keep_order`, rows keep their input order instead of being sorted by id, so a shuffled
    corpus stays shuffled. For a Parquet table, this is the order in which the rows were written.

    No task needs to hold a whole shard: documents are shuffled once, into key ranges with
    precomputed byte and row offsets.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    rows = _key_by_file_position(docs) if keep_order else _key_by_id(docs)
    rows = rows.withColumn("size", F.octet_length(text_or_empty()).cast("long") + 1)
    sizes = stored(rows.select("key", "size"))
    if _has_skewed_key(sizes):
        unique_key = F.col("key").withField("repeat", F.col("number"))
        rows = rows.withColumn("number", F.monotonically_increasing_id())
        rows = stored(rows.withColumn("key", unique_key).drop("number"))
        sizes = rows.select("key", "size")
    ranges, total = _range_offsets(sizes)

    # One row per shard, so the broadcast size is bounded by `n_shards`.
    shard_starts = _add_rank_and_shard(sizes, ranges, total, n_shards).groupBy("shard")
    shard_starts = F.broadcast(shard_starts.agg(F.min("rank").alias("first_rank")))
    sharded = _add_rank_and_shard(rows, ranges, total, n_shards).join(
        shard_starts, "shard", "left"
    )
    slot = F.col("rank") - F.col("first_rank")
    return unpack_columns(sharded, docs.columns, size="size", shard="shard", slot=slot)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _key_by_id(docs: DataFrame) -> DataFrame:
    return pack_columns(docs).withColumn(
        "key", _key(F.col("doc"), F.xxhash64("text"), F.lit(0))
    )


def _key_by_file_position(docs: DataFrame) -> DataFrame:
    """Key rows by writer task, file sequence number within that task, and row index in the file.

    Spark reads large files first, so partition order does not reflect write order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        docs = stored(docs)
        metadata = docs.metadataColumn("_metadata")
    task, file_seq, _ = file_sort_columns(metadata["file_name"])
    key = _key(
        task,
        F.coalesce(file_seq, F.xxhash64(metadata["file_path"])),
        metadata["row_index"],
    )
    return pack_columns(docs, key=key)


def _key(first: Column, tiebreaker: Column, repeat: Column) -> Column:
    return F.struct(
        first.isNull(), F.coalesce(first, F.lit(0)), tiebreaker, repeat
    ).cast(_KEY_SCHEMA)


def _has_skewed_key(sizes: DataFrame) -> bool:
    duplicate_sizes = sizes.groupBy("key").agg(
        (F.sum("size") - F.max("size")).alias("bytes")
    )
    return not duplicate_sizes.filter(F.col("bytes") > MAX_REPEAT_BYTES).isEmpty()


def _range_offsets(sizes: DataFrame) -> tuple[list[dict], int]:
    """Return each range partition's first key, byte offset and row offset, plus the total bytes."""
    # Set the partition count explicitly: ranges must be sized for the texts, not this narrow table.
    n_ranges = _RANGES_PER_TASK * int(
        sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    totals = (
        sizes.repartitionByRange(n_ranges, "key")
        .groupBy(F.spark_partition_id())
        .agg(
            F.min("key").alias("first"),
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
        )
    )
    partitions = sorted(totals.collect(), key=lambda part: part["first"])
    byte_offsets = list(accumulate((part["bytes"] for part in partitions), initial=0))
    row_offsets = accumulate((part["rows"] for part in partitions), initial=0)
    ranges = [
        {"first": part["first"].asDict(), "bytes": byte_offset, "rows": row_offset}
        for part, byte_offset, row_offset in zip(partitions, byte_offsets, row_offsets)
    ]
    return ranges, byte_offsets[-1]


def _add_rank_and_shard(
    rows: DataFrame, ranges: list[dict], total: int, n_shards: int
) -> DataFrame:
    """Add each row's global `rank` and its `shard`."""
    window = Window.partitionBy("range").orderBy("key")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_offset = F.col("range.bytes") + F.sum("size").over(running_window)
    twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20,0)")
    shard = F.call_function("div", twice_midpoint * n_shards, F.lit(2 * max(total, 1)))
    return rows.withColumn("range", _find_range(ranges)).withColumns(
        {
            "rank": F.col("range.rows") + F.row_number().over(window) - 1,
            "shard": shard.cast("int"),
        }
    )


def _find_range(ranges: list[dict]) -> Column:
    """Binary-search for the last range that starts at or before the row's key."""
    table = constant(ranges, _RANGES_SCHEMA)
    steps = constant(
        [2**bit for bit in reversed(range(len(ranges).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(table, index + step)["first"] <= F.col("key")
        return F.when(can_advance, index + step).otherwise(index)

    return F.get(table, F.aggregate(steps, F.lit(0), advance))
