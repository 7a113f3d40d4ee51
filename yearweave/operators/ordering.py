"""Row numbers and running sums over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.workspace import materialize

MAX_GROUP_ROWS = 100_000


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, sorted by `order`."""
    return with_running_sum(df, "position", F.lit(1), order, group)


def with_running_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of `weight` within each group. Group keys must not be null.

    Small groups use a plain window. Otherwise the rows are range-partitioned, and each partition's
    local running sum is offset by the totals of the preceding partitions.
    """

    def running_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if (
        group
        and df.groupBy(*group).count().filter(F.col("count") > MAX_GROUP_ROWS).isEmpty()
    ):
        return df.withColumn(output_col, running_sum(*group))

    # Range boundaries are randomly sampled, so materialize the result before reading it twice.
    range_partitioned = df.repartitionByRange(*group, *order)
    with_partition_id = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_keys = [*group, "_slice"]
    preceding_window = Window.partitionBy(*group).orderBy("_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets = (
        with_partition_id.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *partition_keys, F.sum("_total").over(preceding_window).alias("_offset")
        )
        .filter(F.col("_offset").isNotNull())
    )
    return with_partition_id.join(F.broadcast(offsets), partition_keys, "left").select(
        *df.columns,
        (running_sum(*partition_keys) + F.coalesce("_offset", F.lit(0))).alias(
            output_col
        ),
    )
