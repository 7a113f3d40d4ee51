"""Emissions analysis jobs. Cross-entity comparisons use only leaf entities."""

from pyspark.sql import DataFrame, SparkSession

from yearweave.operators import consumption, elasticity, inequality, peers, trends
from yearweave.operators.groups import filter_leaf_rows
from yearweave.sources.tables import read_table, read_tables

_ELASTICITY_MEASURES = (
    "co2",
    "consumption_co2",
    "total_ghg",
    "primary_energy_consumption",
)


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top ten emitters by total, per capita and cumulative emissions."""
    return trends.top_emitters(_read_leaf_panel(spark, data_dir))


def peak_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's peak emissions year and compare its latest emissions with the peak."""
    return trends.find_peak_emissions(read_table(spark, data_dir, "panel"))


def decoupling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find economies whose GDP grew over ten years while emissions fell, also trade-adjusted."""
    return trends.compute_decoupling(read_table(spark, data_dir, "panel"))


def emission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose annual emissions changes into Kaya factors: population, income, energy, carbon."""
    return trends.compute_kaya_factors(read_table(spark, data_dir, "panel"))


def forecast_co2_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entity's CO2 five years ahead from its trend over the last ten years."""
    return trends.forecast_trend(read_table(spark, data_dir, "panel"))


def emissions_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted global inequality in per capita emissions for each year."""
    return inequality.compute_emissions_inequality(_read_leaf_panel(spark, data_dir))


def fair_share_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's cumulative emissions with an equal per capita share of the world's."""
    return inequality.compute_fair_shares(_read_leaf_panel(spark, data_dir))


def income_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income elasticities of emissions and energy with country and year fixed effects."""
    return elasticity.estimate_income_elasticity(
        _read_leaf_panel(spark, data_dir), _ELASTICITY_MEASURES
    )


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest neighbors by per capita emissions in the last ten years."""
    return peers.find_similar_countries(
        *read_tables(spark, data_dir, "panel", "entities")
    )


def cluster_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group country-years into five clusters by the fuel mix of their emissions."""
    return peers.cluster_fuel_mix(_read_leaf_panel(spark, data_dir))


def estimate_consumption_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a consumption-based emissions model on data up to 2017 and predict for all rows."""
    return consumption.estimate_consumption(_read_leaf_panel(spark, data_dir))


def _read_leaf_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_leaf_rows(*read_tables(spark, data_dir, "panel", "entities"))
