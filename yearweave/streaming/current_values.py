"""Maintain each provider's latest values and the regional totals derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.operators.balance import greatest_per_key
from yearweave.operators.groups import compute_group_totals
from yearweave.operators.observations import (
    PROVIDER_CELL_KEYS,
    RECENCY_COLUMNS,
    standardize,
    filter_valid,
)
from yearweave.schema import KEY_COLUMNS
from yearweave.sources.store import Store, UpsertTable

LATEST_VALUES = UpsertTable(
    "values", lambda df: greatest_per_key(df, PROVIDER_CELL_KEYS, RECENCY_COLUMNS)
)
COUNTRY_CO2 = UpsertTable(
    "country_co2",
    lambda df: greatest_per_key(df, KEY_COLUMNS, RECENCY_COLUMNS),
    bucket=lambda: F.floor(F.col("year") / 10),
)
GROUP_TOTALS = "group_totals"


def update_latest_values(aliases: DataFrame, store: Store, batch: DataFrame) -> None:
    """Upsert a batch. A late-arriving older edition never overwrites a newer one."""
    df = standardize(batch, aliases).select(
        *PROVIDER_CELL_KEYS, *RECENCY_COLUMNS, "value", "unit"
    )
    LATEST_VALUES.upsert(store, df)


def update_group_totals(
    aliases: DataFrame, members: DataFrame, store: Store, batch: DataFrame
) -> None:
    """Upsert a batch's CO2 values and recompute the group totals for the affected years.

    Applying deltas instead would accumulate floating-point error from replaced values.
    """
    df = standardize(batch, aliases, ["co2"])
    COUNTRY_CO2.upsert(
        store, df.select(*KEY_COLUMNS, *RECENCY_COLUMNS, F.col("value").alias("co2"))
    )
    # Small enough to broadcast: one row per calendar year.
    affected_years = F.broadcast(filter_valid(batch, ["co2"]).select("year").distinct())
    totals = compute_group_totals(
        COUNTRY_CO2.read(store, affected_years), members, ["co2"]
    )
    totals = totals.withColumnRenamed("members", "reporters")
    if store.parts(GROUP_TOTALS):
        totals = totals.unionByName(
            store.read(GROUP_TOTALS).join(affected_years, "year", "left_anti")
        )
    store.replace(GROUP_TOTALS, totals)
