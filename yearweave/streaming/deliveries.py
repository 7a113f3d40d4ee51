"""Sessionize observations into deliveries per provider and entity.

A delivery is a time interval. Single rows and stored deliveries use the same merge logic, so a
late-arriving row can extend a delivery or merge two, across batches and restarts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.sources.store import Store, UpsertTable

SESSION_GAP_MICROSECONDS = 30 * 60 * 1_000_000

_SESSION_KEYS = ("provider", "entity")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or are at most the session gap apart, per provider and entity."""
    start = F.unix_micros("first_sent")
    end = F.unix_micros("last_sent")
    # Spans that start in the same 30-minute bucket always share a session. Pre-aggregating them
    # limits the window input to 48 rows per session key and day, regardless of skew.
    bucketed_df = _aggregate_spans(
        spans.withColumn("span", F.floor(start / SESSION_GAP_MICROSECONDS))
    )
    window = Window.partitionBy(*_SESSION_KEYS).orderBy("first_sent")
    gap = start - F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = bucketed_df.withColumn("is_new", gap > SESSION_GAP_MICROSECONDS)
    return _aggregate_spans(
        flagged_df.withColumn("span", F.count_if("is_new").over(window))
    )


DELIVERIES = UpsertTable("deliveries", merge_spans)


def update_deliveries(store: Store, batch: DataFrame) -> None:
    """Upsert a batch's rows into the deliveries table."""
    spans = batch.filter(F.col("entity").isNotNull()).select(
        *_SESSION_KEYS,
        *_alias_as_first_and_last("sent_at", "sent"),
        F.lit(1).cast("bigint").alias("row_count"),
        *_alias_as_first_and_last("year", "year"),
    )
    DELIVERIES.upsert(store, spans)


def _alias_as_first_and_last(col_name: str, suffix: str) -> list[Column]:
    return [F.col(col_name).alias(f"{prefix}_{suffix}") for prefix in ("first", "last")]


def _aggregate_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy(*_SESSION_KEYS, "span")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("row_count").alias("row_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .drop("span")
    )
