"""Detect duplicate cell keys in a provider's edition, within one load or across loads."""

from functools import partial

from pyspark.sql import DataFrame

from yearweave.operators.data_checks import check_unique_key
from yearweave.operators.observations import harmonize_names
from yearweave.sources.keyed_history import KeyedHistory
from yearweave.sources.store import Store
from yearweave.workspace import materialize, run_concurrently

CELL_KEYS = ("provider", "version", "country", "year", "measure")

# Providers deliver and correct an edition one entity at a time.
_DELIVERY_KEYS = CELL_KEYS[:3]


def extract_keyed_rows(observations_df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return `CELL_KEYS`, `obs_id` and `value` for rows with a non-null entity and year."""
    harmonized_df = harmonize_names(
        observations_df.filter("entity IS NOT NULL AND year IS NOT NULL"), aliases
    )
    return harmonized_df.select(*CELL_KEYS, "obs_id", "value")


def stage_load(
    observations_df: DataFrame, aliases: DataFrame, store: Store
) -> DataFrame:
    """Return a load's duplicate-key findings and stage it to enter the history on next commit."""
    history = KeyedHistory(store, CELL_KEYS, _DELIVERY_KEYS)
    load_df = materialize(extract_keyed_rows(observations_df, aliases))
    combined_df = load_df.union(history.rows_sharing_keys(load_df))
    tasks = partial(check_unique_key, combined_df, CELL_KEYS), partial(
        history.stage, load_df
    )
    findings_df, _ = run_concurrently(observations_df.sparkSession, *tasks)
    return findings_df


def check_load(
    observations_df: DataFrame,
    aliases: DataFrame,
    store: Store,
    name: str | None = None,
) -> DataFrame:
    """Check a new load and the stored history for duplicate keys, then add the load to the history.

    The result equals checking all loads at once, restricted to the keys in this load. It is written
    to the `findings` table in the same commit as the load. Calls with a `name` are therefore
    idempotent and safe for a scheduler to retry: the load is stored once and its original findings
    are returned. Without a name, each call is a separate load, so resubmitted rows count as resent.
    """
    part_index_by_name = store.notes.setdefault("named_loads", {})
    if (part_index := part_index_by_name.get(name)) is None:
        part_index = len(store.parts("findings"))
        store.append("findings", stage_load(observations_df, aliases, store))
        if name is not None:
            part_index_by_name[name] = part_index
        store.commit()
    return store.spark.read.parquet(store.parts("findings")[part_index])
