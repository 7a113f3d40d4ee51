"""Incrementally maintain a table of CO2, its growth and its running total, one edition at a time.

Each cell records the edition and id of its value, and the store records a checksum of each applied
edition. Late corrections and out-of-order editions thus yield the same table as a full recompute.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.numbers import present
from yearweave.operators.balance import greatest_per_key
from yearweave.operators.indicators import cumulative_sum, growth_abs
from yearweave.operators.layout import country_year_window
from yearweave.operators.observations import RECENCY_COLUMNS
from yearweave.schema import KEY_COLUMNS
from yearweave.sources.store import Store, UpsertTable
from yearweave.workspace import materialize

_COUNTRY_BUCKETS = 16

TOTALS_TABLE = UpsertTable(
    "running_totals",
    lambda df: greatest_per_key(df, KEY_COLUMNS, ["commit"]),
    bucket=lambda: F.pmod(F.xxhash64("country"), F.lit(_COUNTRY_BUCKETS)),
)

_CELL_COLUMNS = (*KEY_COLUMNS, *RECENCY_COLUMNS, "co2")


def read(store: Store) -> DataFrame:
    """Return the table as of the last committed edition."""
    return TOTALS_TABLE.read(store).drop(*RECENCY_COLUMNS, "commit")


def start(store: Store, panel_df: DataFrame) -> None:
    """Seed an empty store from the panel. Seed values are unversioned, so any edition overrides."""
    null_recency_cols = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    seed_df = panel_df.select(*KEY_COLUMNS, *null_recency_cols, present("co2")).toDF(
        *_CELL_COLUMNS
    )
    TOTALS_TABLE.upsert(store, _with_totals(store, seed_df))
    store.commit()


def apply_pending_editions(store: Store, standardized_df: DataFrame) -> None:
    """Apply the new or changed editions in `standardized_df`, in version order."""
    latest_aggs = F.max("obs_id").alias("obs_id"), F.max_by("value", "obs_id").alias(
        "co2"
    )
    editions_df = materialize(
        standardized_df.groupBy("version", *KEY_COLUMNS).agg(*latest_aggs)
    )
    # One row per edition, so this is safe to collect.
    checksums_df = editions_df.groupBy("version").agg(
        F.count("*"), F.bit_xor(F.xxhash64(*_CELL_COLUMNS))
    )
    for version, *checksum in sorted(checksums_df.collect()):
        if store.notes.get(version) != checksum:
            store.notes[version] = checksum
            apply_edition(
                store, version, editions_df.filter(F.col("version") == version)
            )


def apply_edition(store: Store, version: str, edition_df: DataFrame) -> None:
    """Merge in an `obs_id` and `co2` per cell, rewriting each country from its first change on."""
    updates_df = edition_df.withColumn("version", F.lit(version)).select(
        *_CELL_COLUMNS, F.lit(True)
    )
    existing_df = TOTALS_TABLE.read(store, edition_df.select("country"))
    merged_df = (
        existing_df.select(*_CELL_COLUMNS, F.lit(False).alias("is_new"))
        .union(updates_df)
        .repartition("country")
        .transform(greatest_per_key, KEY_COLUMNS, [*RECENCY_COLUMNS, "is_new"])
    )
    cumulative_window = country_year_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = _with_totals(store, merged_df).withColumn(
        "is_affected", F.max("is_new").over(cumulative_window)
    )
    TOTALS_TABLE.upsert(
        store, totals_df.filter("is_affected").drop("is_new", "is_affected")
    )
    store.commit(version)


def _with_totals(store: Store, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "co2_growth_abs": growth_abs(F.col("co2")),
            "cumulative_co2": cumulative_sum(F.col("co2")),
            "commit": F.lit(store.number + 1),
        }
    )
