"""Data quality jobs. Violations are returned as rows, never raised as errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearweave.operators import data_checks
from yearweave.plans.quality import unique_keys
from yearweave.schema import FUEL_COLUMNS
from yearweave.sources.store import Store
from yearweave.sources.tables import read_table, read_tables
from yearweave.workspace import get_work_folder


def check_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel rows in which all values are missing."""
    return data_checks.check_empty_rows(read_table(spark, data_dir, "panel"))


def check_non_negative(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = ("co2", *FUEL_COLUMNS)
) -> DataFrame:
    """Find negative fossil emissions. Land use and trade can be negative, so they are skipped."""
    return data_checks.check_non_negative(
        read_table(spark, data_dir, "panel"), measures
    )


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate cell keys within an edition after mapping entities to canonical names."""
    keyed_df = unique_keys.extract_keyed_rows(
        *read_tables(spark, data_dir, "observations", "aliases")
    )
    return data_checks.check_unique_key(keyed_df, unique_keys.CELL_KEYS)


def check_new_load(
    spark: SparkSession,
    load_dir: str,
    output_dir: str | None = None,
    load_name: str | None = None,
) -> DataFrame:
    """Find cell keys in a new load that are duplicated within it or in the stored history."""
    history_store = Store(spark, get_work_folder(spark, output_dir, "cell_history"))
    observations_df, aliases_df = read_tables(
        spark, load_dir, "observations", "aliases"
    )
    return unique_keys.check_load(observations_df, aliases_df, history_store, load_name)


def check_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered countries with no emissions data, or none for the latest year."""
    return data_checks.check_coverage(
        *read_tables(spark, data_dir, "panel", "entities"), "co2"
    )


def reconcile_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where the sum of emissions by fuel differs from the total by more than 1%."""
    return data_checks.reconcile_fuels(read_table(spark, data_dir, "panel"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing years within each time series."""
    return data_checks.series_gaps(read_table(spark, data_dir, "panel"))


def flag_series_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag emissions that are outliers relative to nearby years, such as decimal point errors."""
    return data_checks.find_series_spikes(read_table(spark, data_dir, "panel"), "co2")
