"""Ingest provider observations, storing each row once as either accepted or quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.operators.observations import deduplicate_with_counts, validation_outcome
from yearweave.sources.store import Store
from yearweave.workspace import materialize

_TABLE_NAME = "observations"
_EDITION_KEYS = ("provider", "version")


def load(store: Store, observations_df: DataFrame) -> DataFrame:
    """Append rows with a new `obs_id` and return outcome counts for all rows in this load.

    The counts depend only on this load: an already stored row is counted the same way as before.
    """
    area = F.when(F.col("outcome") == "accepted", "accepted").otherwise("quarantine")
    deduplicated_df = deduplicate_with_counts(
        observations_df, gathered_by=_EDITION_KEYS
    )
    classified_df = deduplicated_df.withColumn(
        "outcome", validation_outcome()
    ).withColumn("area", area)
    if not store.parts(_TABLE_NAME):
        _append(store, classified_df, gather=False)
        return _count_outcomes(_read_stored_rows(store))

    classified_df = materialize(classified_df)
    # Duplicates always belong to the same edition, so other editions' partitions can be pruned.
    versions = classified_df.agg(F.collect_set("version")).first()[0]
    existing_df = _read_stored_rows(store).filter(F.col("version").isin(versions))
    if not (
        new_df := materialize(classified_df.join(existing_df, "obs_id", "left_anti"))
    ).isEmpty():
        _append(store, new_df)
    return _count_outcomes(classified_df)


def read_accepted(store: Store) -> DataFrame:
    """Return the valid rows. Filtering on provider or version enables partition pruning."""
    return (
        _read_stored_rows(store)
        .filter("area = 'accepted'")
        .drop("area", "outcome", "copies")
    )


def read_quarantined(store: Store) -> DataFrame:
    """Return the rejected rows, with the rejection reason in `outcome`."""
    return _read_stored_rows(store).filter("area = 'quarantine'").drop("area", "copies")


def _append(store: Store, classified_df: DataFrame, gather: bool = True) -> None:
    store.append(
        _TABLE_NAME, classified_df, partition_by=("area", *_EDITION_KEYS), gather=gather
    )
    store.commit()


def _count_outcomes(classified_df: DataFrame) -> DataFrame:
    """Count rows per edition and `outcome`. Dropped duplicates are counted as `repeat`."""
    counts_df = classified_df.groupBy(*_EDITION_KEYS, "outcome").agg(
        F.count("*").alias("firsts"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    stacked_counts = F.stack(F.lit(2), "outcome", "firsts", F.lit("repeat"), "repeats")
    return (
        counts_df.select(*_EDITION_KEYS, stacked_counts.alias("outcome", "rows"))
        .filter(F.col("rows") > 0)
        .groupBy(*_EDITION_KEYS, "outcome")
        .agg(F.sum("rows").alias("row_count"))
    )


def _read_stored_rows(store: Store) -> DataFrame:
    # Empty strings in partition columns are read back as null.
    return store.read(_TABLE_NAME).fillna("", list(_EDITION_KEYS))
