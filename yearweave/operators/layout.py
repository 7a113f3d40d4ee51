"""Schema and reshaping helpers for panels: one row per country and year, with numeric columns.

Per-country windows and collected lists are safe at any scale, as a country has one row per year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from yearweave.functions.columns import column, unpivot_fields
from yearweave.functions.json_text import sparse_record
from yearweave.functions.numbers import present
from yearweave.operators.ordering import with_row_number
from yearweave.schema import ID_COLUMNS, KEY_COLUMNS, LEADING_COLUMNS


def get_value_columns(panel: DataFrame) -> list[str]:
    """Return the names of all non-identifier columns."""
    return [name for name in panel.columns if name not in ID_COLUMNS]


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]


def get_measure_columns(panel: DataFrame) -> list[str]:
    """Return the names of the provider-reported columns, in published order."""
    return sorted(
        name for name in get_float_columns(panel) if name not in LEADING_COLUMNS
    )


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN with null so missing values have one representation. Column metadata is kept."""
    float_columns = get_float_columns(df)
    return df.select(
        *(
            (
                present(f.name).alias(f.name, metadata=f.metadata)
                if f.name in float_columns
                else column(f.name)
            )
            for f in df.schema
        )
    )


def sort_column_names(names: Sequence[str]) -> list[str]:
    """Return the required leading columns, followed by the rest in alphabetical order."""
    if missing := [name for name in LEADING_COLUMNS if name not in names]:
        raise ValueError(f"Leading columns are absent: {', '.join(missing)}")
    return [*LEADING_COLUMNS, *sorted(set(names).difference(LEADING_COLUMNS))]


def order_columns(panel: DataFrame) -> DataFrame:
    """Return the panel with its columns in published order."""
    return panel.select(*map(column, sort_column_names(panel.columns)))


def sort_panel(panel: DataFrame) -> DataFrame:
    """Put the columns in published order and sort the rows by country, then year.

    A country's rows stay in one partition, so grouping the result by country keeps the order.
    """
    return (
        order_columns(panel)
        .repartitionByRange("country")
        .sortWithinPartitions(*KEY_COLUMNS)
    )


def country_year_window() -> WindowSpec:
    """Return a window partitioned by country and ordered by year."""
    return Window.partitionBy("country").orderBy("year")


def previous_year_value(value: Column) -> Column:
    """Return the country's value for the previous calendar year, or null if that year is missing."""
    is_consecutive = F.lag("year").over(country_year_window()) + 1 == F.col("year")
    return F.when(is_consecutive, F.lag(value).over(country_year_window()))


def latest_year(panel: DataFrame) -> Column:
    """Return the panel's maximum year as a scalar subquery usable from any DataFrame."""
    return panel.agg(F.max("year")).scalar()


def earliest_value(name: str) -> Column:
    """Return an aggregate for the column's value in the earliest year, even if it is null."""
    return F.min_by(name, "year").alias(name)


def list_entities(panel: DataFrame) -> DataFrame:
    """List the panel's entities, numbered in published order, with ISO code and year coverage."""
    entities = panel.groupBy("country").agg(
        earliest_value("iso_code"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("year_count"),
    )
    return with_row_number(entities, ["country"]).select(
        "country",
        "position",
        *entities.columns[1:],
        (F.col("last_year") == latest_year(panel)).alias("is_current"),
    )


def get_entity_series(panel: DataFrame, country: str) -> DataFrame:
    """Return one entity's rows, numbered in year order, without its name and ISO code."""
    entity_df = normalize_missing(order_columns(panel)).filter(
        F.col("country") == country
    )
    position = F.row_number().over(country_year_window()).alias("position")
    return entity_df.select(
        "year", position, *map(column, get_value_columns(entity_df))
    )


def json_record(panel: DataFrame) -> Column:
    """Serialize a row's year and values as a JSON object, omitting missing values."""
    float_columns = get_float_columns(panel)
    return sparse_record(
        [
            "year",
            *(
                present(n).alias(n) if n in float_columns else n
                for n in get_value_columns(panel)
            ),
        ]
    )


def nest_by_entity(panel: DataFrame) -> DataFrame:
    """Return one row per country with its earliest `iso_code` and sparse JSON `records` by year."""
    year_record = F.struct("year", json_record(panel).alias("record"))
    records = F.sort_array(F.collect_list("dated"))["record"]
    return (
        panel.select(*ID_COLUMNS, year_record.alias("dated"))
        .groupBy("country")
        .agg(earliest_value("iso_code"), records.alias("records"))
    )


def to_long(
    panel: DataFrame, columns: Sequence[str] | None = None, label: str = "indicator"
) -> DataFrame:
    """Unpivot `columns`, by default all value columns, to one row per non-missing value."""
    values = [present(name).alias(name) for name in columns or get_value_columns(panel)]
    return panel.unpivot(list(KEY_COLUMNS), values, label, "value").filter(
        F.col("value").isNotNull()
    )


def count_filled(panel: DataFrame) -> Column:
    """Count a row's value columns that are neither null nor NaN."""
    return F.size(F.array_compact(F.array(*map(present, get_value_columns(panel)))))


def latest_values(panel: DataFrame) -> DataFrame:
    """Return each country's latest value per indicator and its lag behind the newest year."""

    def build_latest_aggs(name: str) -> dict[str, Column]:
        year_with_data = F.when(present(name).isNotNull(), F.col("year"))
        return {
            "year": F.max(year_with_data),
            "value": F.max_by(present(name), year_with_data),
            "years_with_data": F.count(year_with_data),
        }

    latest_values = panel.groupBy("country").agg(
        unpivot_fields("indicator", get_value_columns(panel), build_latest_aggs)
    )
    # Safe to broadcast: one row per value column of the panel.
    newest_years = latest_values.groupBy("indicator").agg(
        F.max("year").alias("newest_year")
    )
    return (
        latest_values.filter(F.col("years_with_data") > 0)
        .join(F.broadcast(newest_years), "indicator")
        .withColumn("years_behind", F.col("newest_year") - F.col("year"))
        .select(
            "country", "indicator", "year", "value", "years_behind", "years_with_data"
        )
    )
