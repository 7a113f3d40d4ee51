"""Jobs that process provider observations."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.functions.numbers import present
from yearweave.operators import layout, observations, profiling, revisions
from yearweave.operators.names import identify_places
from yearweave.operators.splicing import splice_series
from yearweave.operators.wide_merge import combine_tables, merge_tables
from yearweave.plans.feed import ingestion, running_totals
from yearweave.schema import ENERGY_COLUMN, KEY_COLUMNS, MEASURES, SOURCE_MEASURES
from yearweave.sources.bucketed import read_bucketed, write_bucketed
from yearweave.sources.store import Store, save_tables
from yearweave.sources.tables import read_validated_table, read_table, read_tables
from yearweave.workspace import get_work_folder, run_concurrently

DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)


def ingest_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate new rows, store them as accepted or quarantined, and return outcome counts."""
    store = Store(spark, output_dir)
    return ingestion.load(store, read_validated_table(spark, data_dir, "observations"))


def harmonize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row to its canonical entity name and flag whether that name is in the registry."""
    harmonized_df = identify_places(
        *read_tables(spark, data_dir, "observations", "aliases", "entities")
    )
    cell_keys = ("provider", "version", "country", "year", "measure")
    value = present("value").alias("value")
    selected_df = harmonized_df.select(
        "obs_id", *cell_keys, "unit", value, "renamed", "known"
    )
    return observations.deduplicate(selected_df)


def carbon_to_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert carbon mass values to CO2 mass and flag the converted rows."""
    observations_df = read_table(spark, data_dir, "observations")
    deduplicated_df = observations.deduplicate(
        observations_df.select(
            "obs_id",
            "entity",
            "year",
            "measure",
            "unit",
            present("value").alias("value"),
        )
    )
    return observations.carbon_to_co2(
        deduplicated_df.withColumn("converted", observations.is_carbon())
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest values from all providers into one row per country and year."""
    return observations.merge_sources(
        _read_standardized(spark, data_dir, *MEASURES), MEASURES
    )


def merge_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sources and denominators as bucketed wide tables, then join them without a shuffle."""
    store = Store(spark, get_work_folder(spark, output_dir, "source_tables"))
    tables = {
        source: observations.merge_sources(
            _read_standardized(spark, data_dir, *measures), measures
        )
        for source, measures in SOURCE_MEASURES.items()
    }
    denominators_df = layout.normalize_missing(
        read_table(spark, data_dir, "denominators")
    )
    tables["denominators"] = denominators_df.dropDuplicates(list(KEY_COLUMNS))
    return merge_tables(_read_bucketed_tables(store, tables))


def combine_source_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Coalesce provider, fallback provider and panel values, recording each value's source."""
    store = Store(spark, get_work_folder(spark, output_dir, "ranked_tables"))
    standardized_df = _read_standardized(spark, data_dir, *MEASURES)
    is_fallback = F.col("provider") == observations.FALLBACK_PROVIDER
    tables = {
        "providers": observations.merge_sources(
            standardized_df.filter(~is_fallback), MEASURES
        ),
        "fallback": observations.merge_sources(
            standardized_df.filter(is_fallback), MEASURES
        ),
        "panel": read_table(spark, data_dir, "panel").select(*KEY_COLUMNS, *MEASURES),
    }
    return combine_tables(_read_bucketed_tables(store, tables))


def combine_energy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one primary energy series, filling the preferred provider's gaps from the fallback."""
    return observations.combine_sources(
        _read_harmonized(spark, data_dir, ENERGY_COLUMN),
        ENERGY_COLUMN,
        preferred=observations.PREFERRED_ENERGY_PROVIDER,
        fallback=observations.FALLBACK_PROVIDER,
    )


def splice_energy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice the fallback energy series onto the preferred one, rescaled to avoid level shifts."""
    preferred = observations.PREFERRED_ENERGY_PROVIDER
    fallback = observations.FALLBACK_PROVIDER
    pivoted_df = observations.pivot_provider_series(
        _read_harmonized(spark, data_dir, ENERGY_COLUMN),
        ENERGY_COLUMN,
        preferred,
        fallback,
    )
    provider = F.when(F.col("preferred").isNotNull(), preferred).otherwise(fallback)
    spliced_df = splice_series(pivoted_df, "preferred", "fallback", ENERGY_COLUMN)
    return spliced_df.select(
        *KEY_COLUMNS,
        ENERGY_COLUMN,
        provider.alias("provider"),
        "anchor_year",
        "splice_factor"
    )


def refresh_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest provider values, cell by cell, into a stored copy of the panel."""
    store = Store(spark, output_dir)
    if not store.parts("panel"):
        panel_df = layout.order_columns(read_table(spark, data_dir, "panel"))
        store.replace(
            "panel",
            layout.normalize_missing(panel_df).withColumn("action", F.lit("kept")),
        )
        store.commit()
    existing_df = store.read("panel")
    measures = layout.get_measure_columns(existing_df)
    updates_df = observations.merge_sources(
        _read_standardized(spark, data_dir, *measures), measures
    )
    store.replace("panel", observations.upsert_cells(existing_df, updates_df))
    store.commit()
    return store.read("panel")


def refresh_running_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored CO2 growth and running totals, one edition at a time."""
    store = Store(spark, get_work_folder(spark, output_dir, "running_totals"))
    if not store.number:
        running_totals.start(store, read_table(spark, data_dir, "panel"))
    running_totals.apply_pending_editions(
        store, _read_standardized(spark, data_dir, "co2")
    )
    return running_totals.read(store)


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every provider value, as reported, with the range of editions in which it was valid."""
    history_df = revisions.revision_history(_read_harmonized(spark, data_dir))
    return save_tables(spark, output_dir, history=history_df).read("history")


def values_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return point-in-time provider values as of `cutoff`, alongside the current values."""
    return revisions.values_as_of(_read_standardized(spark, data_dir), cutoff)


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each edition's additions and revisions relative to its provider's earlier data."""
    return revisions.revision_impact(_read_standardized(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per provider, measure and unit, as a basis for thresholds."""
    return profiling.compute_value_quantiles(
        read_table(spark, data_dir, "observations")
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct name and cell counts per edition, per provider and for the whole feed."""
    return profiling.estimate_feed_coverage(read_table(spark, data_dir, "observations"))


def _read_bucketed_tables(
    store: Store, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = (
        partial(write_bucketed, store, *named_table, KEY_COLUMNS)
        for named_table in tables.items()
    )
    run_concurrently(store.spark, *write_tasks)
    store.commit()
    return {name: read_bucketed(store, name) for name in tables}


def _read_harmonized(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read valid rows for `measures` (all by default) with canonical names and original units."""
    observations_df, aliases_df = read_tables(
        spark, data_dir, "observations", "aliases"
    )
    return observations.harmonize_names(
        observations.filter_valid(observations_df, measures), aliases_df
    )


def _read_standardized(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    return observations.carbon_to_co2(_read_harmonized(spark, data_dir, *measures))
