"""Jobs that enrich, aggregate and reshape the panel."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from yearweave.operators import denominators, groups, layout, repair
from yearweave.operators.trends import co2_per_capita
from yearweave.schema import FUEL_COLUMNS, KEY_COLUMNS, WORLD
from yearweave.sources.store import save_tables
from yearweave.sources.tables import read_table, read_tables

_REGISTER_TABLES = ("country_groups", "memberships", "entities")


def entity_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel's entities in published order, with their codes and year coverage."""
    return layout.list_entities(read_table(spark, data_dir, "panel"))


def entity_series(
    spark: SparkSession, data_dir: str, country: str = WORLD
) -> DataFrame:
    """Return the full time series for one entity."""
    return layout.get_entity_series(read_table(spark, data_dir, "panel"), country)


def panel_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel to long format, with one row per value."""
    return layout.to_long(read_table(spark, data_dir, "panel"))


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and its reporting lag for each country and indicator."""
    return layout.latest_values(read_table(spark, data_dir, "panel"))


def attach_denominators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the panel's population, GDP and codes with current estimates and registry values."""
    tables = read_tables(spark, data_dir, "panel", "denominators", "entities")
    return denominators.attach_denominators(*tables)


def interpolate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate population between benchmark years so early years also get per capita values."""
    panel_df, denominators_df = read_tables(spark, data_dir, "panel", "denominators")
    interpolated_df = denominators.interpolate_population(
        panel_df.select(*KEY_COLUMNS, "co2"), denominators_df
    )
    return interpolated_df.withColumn("co2_per_capita", co2_per_capita()).drop("co2")


def fold_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll one-off events up into their country and flag their rows for exclusion from totals."""
    panel_df, entities_df = read_tables(spark, data_dir, "panel", "entities")
    return groups.roll_up_entities(
        panel_df, entities_df, layout.get_measure_columns(panel_df)
    )


def world_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual world total of each measure, alongside the reported world value."""
    panel_df, entities_df = read_tables(spark, data_dir, "panel", "entities")
    return groups.world_totals(
        panel_df, entities_df, layout.get_measure_columns(panel_df)
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the panel by continent, subregion, income group and bloc."""
    return _compute_totals(spark, data_dir, groups.direct_members)


def group_totals_excluding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for regions that exclude specific members."""
    return _compute_totals(spark, data_dir, groups.members_excluding)


def nested_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll emissions up the region hierarchy, counting each country once per region."""
    return _compute_totals(spark, data_dir, groups.nested_members, ["co2"])


def group_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the member and population coverage of each group total."""
    panel_df, denominators_df, *registry_dfs = read_tables(
        spark, data_dir, "panel", "denominators", *_REGISTER_TABLES
    )
    members_df = groups.direct_members(*registry_dfs)
    return groups.compute_group_coverage(
        panel_df, members_df, denominators_df, layout.get_measure_columns(panel_df)
    )


def repair_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the panel for release and store it with the quarantined rows and a change log."""
    panel_df, aliases_df = read_tables(spark, data_dir, "panel", "aliases")
    tables = repair.repair_panel(
        panel_df, aliases_df, non_negative=("co2", *FUEL_COLUMNS)
    )
    return save_tables(spark, output_dir, **tables._asdict()).read("repaired_panel")


def _compute_totals(
    spark: SparkSession,
    data_dir: str,
    find_members: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    measures: Sequence[str] | None = None,
) -> DataFrame:
    panel_df, *registry_dfs = read_tables(spark, data_dir, "panel", *_REGISTER_TABLES)
    sum_columns = [
        "population",
        "gdp",
        *(measures or layout.get_measure_columns(panel_df)),
    ]
    return groups.compute_group_totals(
        panel_df, find_members(*registry_dfs), sum_columns
    )
