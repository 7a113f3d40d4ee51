"""Alerts for incoming values that deviate substantially from the published values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.operators.balance import lookup
from yearweave.operators.layout import get_measure_columns, normalize_missing
from yearweave.operators.observations import deduplicate, standardize, filter_valid
from yearweave.schema import KEY_COLUMNS
from yearweave.sources.store import Store, UpsertTable
from yearweave.streaming.days import get_sent_days, sent_day, sent_month

# Alerts are deduplicated before they are written, so the merge function is the identity.
ALERTS = UpsertTable("alerts", lambda df: df, bucket=sent_month)


def find_large_revisions(
    df: DataFrame, panel: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return standardized rows whose relative deviation from `published` exceeds `tolerance`."""
    measures = get_measure_columns(panel)
    published_df = normalize_missing(panel.select(*KEY_COLUMNS, *map(column, measures)))
    incoming_df = df.select(
        "obs_id", "provider", *KEY_COLUMNS, "measure", "value", sent_day()
    )
    measure_cases = [
        F.when(F.col("measure") == name, column(name)) for name in measures
    ]
    published_value = F.coalesce(*measure_cases, F.lit(None).cast("double")).alias(
        "published"
    )
    joined_df = lookup(incoming_df, published_df, KEY_COLUMNS, "inner").select(
        *incoming_df.columns, published_value
    )
    abs_diff = F.abs(F.col("value") - F.col("published"))
    return deduplicate(joined_df.filter(abs_diff > tolerance * F.abs("published")))


def update_alerts(
    aliases: DataFrame, panel: DataFrame, store: Store, batch: DataFrame
) -> None:
    """Add the batch's alerts, skipping resent rows that have already raised one.

    The panel is pruned to the batch's years and measures, and existing alerts to its months.
    """
    measures = get_measure_columns(panel)
    years, batch_measures = (
        filter_valid(batch, measures)
        .agg(*map(F.collect_set, ("year", "measure")))
        .first()
    )
    pruned_panel = panel.filter(F.col("year").isin(years)).drop(
        *set(measures).difference(batch_measures)
    )
    alerts = find_large_revisions(standardize(batch, aliases), pruned_panel)
    if store.parts(ALERTS.name):
        alerts = alerts.join(
            ALERTS.read(store, get_sent_days(batch)), "obs_id", "left_anti"
        )
    ALERTS.upsert(store, alerts)
