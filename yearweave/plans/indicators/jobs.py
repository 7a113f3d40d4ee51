"""Jobs that derive unrounded indicators. A missing input or division by zero yields null."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearweave.functions.numbers import present, safe_ratio
from yearweave.operators import formulas, groups, indicators, layout
from yearweave.operators.formulas import PUBLISHED_FORMULAS, Formula
from yearweave.schema import KEY_COLUMNS, TEMPERATURE_CHANGE_COLUMN
from yearweave.sources.tables import read_table, read_tables


def headline_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual CO2 per country: total, per capita, growth, cumulative and global share."""
    panel, entities_df = read_tables(spark, data_dir, "panel", "entities")
    indicator_names = (
        "co2_per_capita",
        "co2_growth_abs",
        "co2_growth_prct",
        "cumulative_co2",
        "share_global_co2",
    )
    derived_df = indicators.derive_indicators(
        panel,
        [PUBLISHED_FORMULAS[name] for name in indicator_names],
        groups.filter_leaf_rows(panel, entities_df),
    )
    return derived_df.select(
        *KEY_COLUMNS, present("co2").alias("co2"), *indicator_names
    )


def per_capita_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per capita emissions in tonnes and per capita energy in kilowatt-hours."""
    return _derive_family(formulas.PER_CAPITA, read_table(spark, data_dir, "panel"))


def intensity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute emissions per unit of GDP and per unit of energy, with and without land use."""
    formula_family = (
        formulas.INCLUDING_LAND_USE,
        *formulas.PER_GDP,
        *formulas.PER_UNIT_ENERGY,
    )
    return _derive_family(formula_family, read_table(spark, data_dir, "panel"))


def trade_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net emissions embedded in trade. Values are positive for net importers."""
    return _derive_family(
        (formulas.NET_TRADE, formulas.TRADE_SHARE), read_table(spark, data_dir, "panel")
    )


def annual_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percentage year-over-year change in emissions."""
    return _derive_family(formulas.GROWTH, read_table(spark, data_dir, "panel"))


def cumulative_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's cumulative emissions by source."""
    return _derive_family(formulas.CUMULATIVE, read_table(spark, data_dir, "panel"))


def share_of_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's percentage share of global annual emissions by source."""
    panel, entities_df = read_tables(spark, data_dir, "panel", "entities")
    return _derive_family(
        formulas.GLOBAL_SHARES, panel, groups.filter_leaf_rows(panel, entities_df)
    )


def share_of_global_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's percentage share of global cumulative emissions by source."""
    panel, entities_df = read_tables(spark, data_dir, "panel", "entities")
    return _derive_family(
        formulas.CUMULATIVE_SHARES, panel, groups.filter_leaf_rows(panel, entities_df)
    )


def warming_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's warming contribution as a percentage of the reported world total."""
    warming_df = read_table(spark, data_dir, "panel").select(
        *KEY_COLUMNS,
        present(TEMPERATURE_CHANGE_COLUMN).alias(TEMPERATURE_CHANGE_COLUMN)
    )
    # One row per calendar year, so this is small enough to broadcast.
    world_df = groups.filter_reported_world(warming_df).select(
        "year", F.col(TEMPERATURE_CHANGE_COLUMN).alias("world_change")
    )
    share = safe_ratio(
        F.col(TEMPERATURE_CHANGE_COLUMN), F.col("world_change"), formulas.PERCENT
    )
    return warming_df.join(F.broadcast(world_df), "year", "left").select(
        *warming_df.columns, "world_change", share.alias(formulas.WARMING_SHARE.name)
    )


def group_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline indicators for regions and income groups from their totals."""
    panel, country_groups_df, memberships_df, entities_df = read_tables(
        spark, data_dir, "panel", "country_groups", "memberships", "entities"
    )
    members_df = groups.direct_members(country_groups_df, memberships_df, entities_df)
    totals_df = groups.compute_group_totals(
        panel, members_df, ["co2", "population"]
    ).drop("members")
    indicator_names = (
        "co2_per_capita",
        "co2_growth_prct",
        "cumulative_co2",
        "share_global_co2",
    )
    derived_df = indicators.derive_indicators(
        totals_df.withColumnRenamed("group_name", "country"),
        [PUBLISHED_FORMULAS[name] for name in indicator_names],
        groups.filter_leaf_rows(panel, entities_df),
    )
    return derived_df.withColumnRenamed("country", "group_name")


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in per capita emissions, intensity, growth and global share."""
    panel, entities_df = read_tables(spark, data_dir, "panel", "entities")
    return _derive_family(
        formulas.TRENDS, panel, groups.filter_leaf_rows(panel, entities_df)
    )


def derive_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every column defined in the formulas table to the panel, in published column order."""
    panel, entities_df, formulas_df = read_tables(
        spark, data_dir, "panel", "entities", "formulas"
    )
    derived_df = indicators.derive_indicators(
        layout.normalize_missing(panel),
        formulas.load_formulas(formulas_df),
        groups.select_world_rows(
            groups.filter_leaf_rows(panel, entities_df),
            panel,
            reported=[TEMPERATURE_CHANGE_COLUMN],
        ),
    )
    return layout.order_columns(derived_df)


def _derive_family(
    formula_family: Iterable[Formula],
    panel: DataFrame,
    world_rows: DataFrame | None = None,
) -> DataFrame:
    """Return the key columns followed by one derived column per formula, sorted by name."""
    sorted_formulas = sorted(formula_family)
    derived_df = indicators.derive_indicators(panel, sorted_formulas, world_rows)
    return derived_df.select(
        *KEY_COLUMNS, *(formula.name for formula in sorted_formulas)
    )
