"""Incrementally track cells that appear more than once in a provider's edition."""

from pyspark.sql import DataFrame

from yearweave.operators.balance import greatest_per_key
from yearweave.plans.quality.unique_keys import CELL_KEYS, stage_load
from yearweave.sources.store import Store, UpsertTable

# A cell's row count never decreases, so the record with the highest count is the latest.
REPEATED_CELLS = UpsertTable(
    "repeated", lambda df: greatest_per_key(df, CELL_KEYS, ["row_count"])
)


def update_repeated_cells(aliases: DataFrame, store: Store, batch: DataFrame) -> None:
    """Recheck the batch's cells for duplicates, reading only stored parts whose filters match."""
    REPEATED_CELLS.upsert(store, stage_load(batch, aliases, store))
