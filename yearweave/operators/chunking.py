"""Content-defined chunking: split ordered records into parts with stable boundaries.

Each record's priority is the hash of its key. A part starts at every record that has the minimum
priority in some window larger than `max_bytes`, as in winnowing (Schleimer et al., SIGMOD 2003).
A boundary therefore depends only on the records within `max_bytes` of it. Inserting, deleting or
updating one record affects parts totalling at most four times `max_bytes`, excluding that record,
regardless of the dataset size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.operators.ordering import with_running_sum
from yearweave.workspace import materialize


def assign_content_defined_parts(
    records_df: DataFrame, key: str, max_bytes: int
) -> DataFrame:
    """Assign each unique `key` a `part` number that increases in key order.

    Every record must have a positive `size`. Only single-record parts can exceed `max_bytes`.
    """
    cumulative_df = with_running_sum(
        records_df.select(key, "size"), "end", F.col("size"), [key]
    )
    start = F.col("end") - F.col("size")
    block = F.call_function("div", start, F.lit(max_bytes))
    offsets_df = materialize(
        cumulative_df.withColumns(
            {"start": start, "block": block, "priority": F.xxhash64(key)}
        )
    )
    part_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("start"))
    )
    return offsets_df.join(
        _find_candidate_boundaries(offsets_df, max_bytes), "block"
    ).select(key, part_start.alias("part"))


def _find_candidate_boundaries(offsets_df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the candidate part start offsets (`cuts`) for the records in each `max_bytes` block.

    A record with a smaller priority on both sides within its block is never a boundary. The number
    of remaining candidates is roughly logarithmic, and they only need comparing with each other.
    """

    def is_running_min(order: Column) -> Column:
        running_min = F.min("priority").over(Window.partitionBy("block").orderBy(order))
        return F.col("priority") == running_min

    def is_boundary(record: Column) -> Column:
        lower_priority_starts = F.filter(
            "near", lambda other: other["priority"] < record["priority"]
        )["start"]
        left = F.array_max(
            F.filter(lower_priority_starts, lambda start: start < record["start"])
        )
        right = F.array_min(
            F.filter(lower_priority_starts, lambda start: start > record["start"])
        )
        span_bytes = F.coalesce(right, F.array_max("near.end")) - F.zeroifnull(left)
        return (record["start"] == 0) | (span_bytes > max_bytes)

    is_candidate = is_running_min(F.asc("start")) | is_running_min(F.desc("start"))
    return (
        offsets_df.withColumn("contends", is_candidate)
        .filter("contends")
        .withColumn(
            "block", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 2))
        )
        .groupBy("block")
        .agg(F.collect_list(F.struct("start", "end", "priority")).alias("near"))
        .select("block", F.filter("near", is_boundary)["start"].alias("cuts"))
    )
