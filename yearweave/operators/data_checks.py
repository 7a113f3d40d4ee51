"""Data quality checks. Each returns the failing rows, so the result is empty for valid data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.columns import unpivot_fields
from yearweave.functions.numbers import is_positive, present
from yearweave.operators.balance import lookup
from yearweave.operators.groups import filter_leaf_entities
from yearweave.operators.layout import (
    country_year_window,
    latest_year,
    to_long,
    get_value_columns,
)
from yearweave.schema import FUEL_COLUMNS, ID_COLUMNS, KEY_COLUMNS
from yearweave.workspace import materialize


def is_empty_row(panel: DataFrame) -> Column:
    """Return a condition that is true when all value columns in a row are missing."""
    return F.coalesce(*map(present, get_value_columns(panel)), F.lit(None)).isNull()


def check_empty_rows(panel: DataFrame) -> DataFrame:
    """Return the ID columns of rows with no values. Population and zeros count as values."""
    return panel.filter(is_empty_row(panel)).select(*ID_COLUMNS)


def check_non_negative(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the negative values in the given measures."""
    return to_long(panel, measures, label="measure").filter(F.col("value") < 0)


def check_unique_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys, flagging those whose values conflict."""
    # Most keys are unique. Counting key hashes filters them out while shuffling little data.
    hashed_df = rows.withColumn("key_hash", F.xxhash64(*key))
    duplicate_hashes_df = (
        hashed_df.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    candidates_df = lookup(
        hashed_df,
        materialize(duplicate_hashes_df),
        ["key_hash"],
        "left_semi",
        counts="count",
    )
    # Each ID has a single value, so distinct IDs can be counted per value and then summed. Each
    # aggregation stage reduces a heavily duplicated key before the next shuffle, limiting skew.
    value_counts_df = candidates_df.groupBy(*key, present("value").alias("value")).agg(
        F.count("*").alias("rows"), F.count_distinct("obs_id").alias("ids")
    )
    return (
        value_counts_df.groupBy(*key)
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("ids").alias("id_count"),
            F.count("value").alias("value_count"),
        )
        .filter(F.col("row_count") > 1)
        .withColumn("conflict", F.col("value_count") > 1)
    )


def check_coverage(panel: DataFrame, entities: DataFrame, measure: str) -> DataFrame:
    """Return registered countries missing the measure entirely or in the panel's latest year."""
    observed_year = F.when(present(measure).isNotNull(), F.col("year"))
    coverage_df = panel.groupBy("country").agg(
        F.count("*").alias("rows"), F.max(observed_year).alias("last_year")
    )
    finding = (
        F.when(F.col("rows").isNull(), "no_rows")
        .when(F.col("last_year").isNull(), "no_values")
        .when(F.col("last_year") < latest_year(panel), "ended")
    )
    return (
        filter_leaf_entities(entities)
        .filter(F.col("fold_into").isNull())
        .join(coverage_df, "country", "left")
        .select("country", finding.alias("finding"), "last_year")
        .filter(F.col("finding").isNotNull())
    )


def reconcile_fuels(
    panel: DataFrame, abs_tol: float = 0.001, rel_tol: float = 0.01
) -> DataFrame:
    """Return rows whose fuel total differs from `co2` by over `abs_tol + rel_tol * abs(co2)`."""
    fuels = [present(name) for name in FUEL_COLUMNS]
    return (
        panel.select(
            *KEY_COLUMNS,
            present("co2").alias("co2"),
            sum(map(F.zeroifnull, fuels)).alias("fuel_total"),
            sum(fuel.isNotNull().cast("int") for fuel in fuels).alias("fuels_present"),
        )
        .withColumn("gap", F.col("co2") - F.col("fuel_total"))
        .filter(
            (F.col("fuels_present") > 0)
            & (F.abs("gap") > abs_tol + rel_tol * F.abs("co2"))
        )
    )


def series_gaps(panel: DataFrame) -> DataFrame:
    """Return each run of missing years between two observed values of a time series."""
    value_columns = get_value_columns(panel)
    preceding_window = country_year_window().rowsBetween(Window.unboundedPreceding, -1)
    # Shuffle only one boolean flag per column, and unpivot only after the window.
    flag_columns = {name: f"has_{index}" for index, name in enumerate(value_columns)}
    flags_df = panel.select(
        *KEY_COLUMNS,
        *(
            present(name).isNotNull().alias(flag_columns[name])
            for name in value_columns
        ),
    )

    def previous_observed_year(name: str) -> Column:
        has_value = F.col(flag_columns[name])
        return F.when(
            has_value, F.max(F.when(has_value, F.col("year"))).over(preceding_window)
        )

    def build_gap_bounds(name: str) -> dict[str, Column]:
        return {
            "gap_start": F.col(flag_columns[name]) + 1,
            "gap_end": F.col("year") - 1,
        }

    return (
        flags_df.withColumns(
            {flag_columns[name]: previous_observed_year(name) for name in value_columns}
        )
        .select("country", unpivot_fields("indicator", value_columns, build_gap_bounds))
        .withColumn("gap_years", F.col("gap_end") - F.col("gap_start") + 1)
        .filter(F.col("gap_years") > 0)
    )


def find_series_spikes(
    panel: DataFrame,
    measure: str,
    years: int = 3,
    factor: float = 3.0,
    min_neighbours: int = 3,
) -> DataFrame:
    """Return outliers more than `factor` times above or below the median of their neighbours.

    Neighbours are the other positive values in the series within `years` years on either side.
    """
    value = F.col(measure)
    n_neighbours = F.size("around")
    preceding = F.collect_list(value).over(
        country_year_window().rangeBetween(-years, -1)
    )
    following = F.collect_list(value).over(country_year_window().rangeBetween(1, years))
    median_low, median_high = (
        F.get("around", F.shiftright(index, 1))
        for index in (n_neighbours - 1, n_neighbours)
    )
    median = F.col("typical")
    return (
        panel.filter(is_positive(measure))
        .select(
            *KEY_COLUMNS,
            measure,
            F.sort_array(F.concat(preceding, following)).alias("around"),
        )
        .filter(n_neighbours >= min_neighbours)
        .select(
            *KEY_COLUMNS,
            measure,
            n_neighbours.alias("neighbours"),
            (median_low / 2 + median_high / 2).alias("typical"),
        )
        .filter((value > factor * median) | (factor * value < median))
        .withColumn("ratio", F.try_divide(value, median))
    )
