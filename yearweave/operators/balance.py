"""Mitigate data skew when a single key or file holds a large share of the data."""

import math
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets of a hot key are hash-partitioned, so each is kept smaller than an average task.
_SALTS_PER_TASK = 2

# Fraction of rows sampled to detect hot keys. It affects only load balancing, not results.
_PROBED_SHARE = 0.02

_BYTES_PER_SCAN_TASK = 128 * 2**20

# Target rows per aggregation task, and the input size up to which the rows fit in a single task.
ROWS_PER_TASK = 600_000
SMALL_INPUT_BYTES = 8 * 2**20

# Target bytes of compressed input per sort or join task.
FILE_BYTES_PER_TASK = 32 * 2**20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: str | None = None,
) -> DataFrame:
    """Join arbitrarily skewed rows to a lookup table with few rows per key.

    The table is broadcast if it is within the session's broadcast threshold. Otherwise each hot key
    is salted in proportion to its row count, and the partition count scales with the input.

    If the table was aggregated from `rows`, `counts` names its per-key row count column, so that
    `rows` is scanned only by the join. Otherwise key counts are estimated from a sample.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    table_bytes = _estimate_plan_bytes(table._jdf.queryExecution().optimizedPlan())
    if table_bytes <= sql_conf.autoBroadcastJoinThreshold():
        return rows.join(F.broadcast(table), list(keys), how)

    key_hash = F.xxhash64(*keys)
    if counts:
        key_counts_df = table.select(key_hash, counts)
        fraction = 1.0
    else:
        key_counts_df = rows.sample(_PROBED_SHARE, seed=0).groupBy(key_hash).count()
        fraction = _PROBED_SHARE
    n_partitions, n_salts = _plan_salting(
        key_hash,
        key_counts_df.toDF("key", "load"),
        ROWS_PER_TASK * fraction,
        sql_conf.numShufflePartitions(),
    )
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return join_with_partitions(
        salted_df, replicated_df, [*keys, "_salt"], how, n_partitions
    ).drop("_salt")


def join_with_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, n_partitions: int
) -> DataFrame:
    """Join using `n_partitions` if that exceeds the session's shuffle partition count.

    Spark coalesces small partitions automatically, but does not split uniformly oversized ones.
    """
    if n_partitions > int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        left = left.repartition(n_partitions, *keys)
        right = right.repartition(n_partitions, *keys)
    return left.join(right, list(keys), how)


def spread(rows: DataFrame, task_bytes: int = _BYTES_PER_SCAN_TASK) -> DataFrame:
    """Repartition across all cores before expensive work if the source tables are small.

    Inputs with at least `task_bytes` per core are returned unchanged to avoid a large shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if _estimate_scan_bytes(rows) < n_cores * task_bytes
        else rows
    )


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate the shuffle partition count that keeps task size bounded as the tables grow."""
    sql_conf = tables[0].sparkSession._jsparkSession.sessionState().conf()
    # Spark reports an effectively infinite default size for sources of unknown size, such as RDDs.
    sizes = (size for table in tables for size in _estimate_scan_sizes(table))
    known_bytes = sum(size for size in sizes if size < sql_conf.defaultSizeInBytes())
    return max(
        math.ceil(known_bytes / FILE_BYTES_PER_TASK), sql_conf.numShufflePartitions()
    )


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
) -> DataFrame:
    """Apply `reduce_fn`, which must process each key independently, on bounded-size partitions.

    Spark normally runs a map-side partial aggregation. When most groups are small this saves
    nothing and makes each task hold its whole split uncompressed. The rows are therefore shuffled
    first, with a partition count based on the row count: by hash, or by key range if `in_ranges`
    is set. Only hot keys are pre-aggregated before the shuffle. They are detected by sampling,
    which does not affect the result.
    """
    if _estimate_scan_bytes(rows) <= SMALL_INPUT_BYTES:
        return reduce_fn(rows.repartitionByRange(*keys) if in_ranges else rows)
    key_hash = F.xxhash64(*keys)
    row_count = F.col("count")
    key_counts_df = (
        rows.select(*keys)
        .sample(_PROBED_SHARE, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
    )
    is_hot = row_count > ROWS_PER_TASK * _PROBED_SHARE
    n_sampled, hot_keys = key_counts_df.agg(
        F.sum(row_count), F.collect_list(F.when(is_hot, F.col("key")))
    ).first()

    n_partitions = math.ceil((n_sampled or 0) / _PROBED_SHARE / ROWS_PER_TASK)
    n_partitions = max(
        n_partitions, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    unskewed_df = rows.filter(~key_hash.isin(hot_keys)) if hot_keys else rows
    repartition_fn = (
        unskewed_df.repartitionByRange if in_ranges else unskewed_df.repartition
    )
    reduced_df = reduce_fn(repartition_fn(n_partitions, *keys))
    return (
        reduced_df.union(reduce_fn(rows.filter(key_hash.isin(hot_keys))))
        if hot_keys
        else reduced_df
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `order`. Each task shuffles only one row per key."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    max_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_best")
    )
    return max_df.select(
        *(name if name in keys else f"_best.{name}" for name in rows.columns)
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key by `order`, with their row number in `place`.

    Spark applies the limit in each task before the shuffle, so this is safe for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def _plan_salting(
    key: Column, key_counts_df: DataFrame, rows_per_task: float, min_partitions: int
) -> tuple[int, Column]:
    """Return the partition count and per-key salt count, given each `key`'s row count in `load`.

    There are at most a few hot keys and salt buckets per task. Salt counts are powers of two, so
    each row is checked against only a few key sets, regardless of how many keys are hot.
    """
    total_rows = key_counts_df.select(F.sum("load")).scalar()
    partition_count = F.greatest(
        F.ceil(total_rows / rows_per_task), F.lit(min_partitions)
    )
    n_buckets = _SALTS_PER_TASK * partition_count
    buckets_df = key_counts_df.select(
        "key", (F.try_divide("load", total_rows) * n_buckets).alias("pieces")
    )
    hot_keys_df = buckets_df.filter("pieces > 1").agg(
        F.collect_list(F.struct("pieces", "key")).alias("hot")
    )
    n_partitions, hot_keys = hot_keys_df.select(partition_count, "hot").first()
    n_salts = F.lit(1)
    for salt_bits, key_group in groupby(
        sorted(hot_keys), lambda row: math.ceil(math.log2(row.pieces))
    ):
        n_salts = F.when(
            key.isin([row.key for row in key_group]), 2**salt_bits
        ).otherwise(n_salts)
    return n_partitions, n_salts


def _estimate_scan_bytes(rows: DataFrame) -> int:
    return sum(_estimate_scan_sizes(rows))


def _estimate_scan_sizes(rows: DataFrame) -> list[int]:
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [_estimate_plan_bytes(scans.apply(index)) for index in range(scans.size())]


def _estimate_plan_bytes(plan) -> int:
    """Return Spark's size estimate for a logical plan without triggering a job."""
    return int(plan.stats().sizeInBytes())
