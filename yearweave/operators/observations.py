"""Resolve raw provider observations to one current value per country, year and measure.

Rows that share an `obs_id` are duplicates. Duplicates and revisions are resolved by aggregation,
never by a window, so partial aggregation shrinks heavily skewed keys before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.functions.numbers import is_finite
from yearweave.functions.text import is_not_blank
from yearweave.operators.balance import (
    join_with_partitions,
    lookup,
    reduce_by_key,
    estimate_partition_count,
)
from yearweave.schema import KEY_COLUMNS, MEASURES

# Tonnes of CO2 per tonne of carbon, as stated in the published dataset.
CO2_PER_CARBON = 3.664

FIRST_YEAR, LAST_YEAR = -10_000, 2_100

PREFERRED_ENERGY_PROVIDER = "power_almanac"
FALLBACK_PROVIDER = "fuel_bureau"

PROVIDER_CELL_KEYS = ("provider", "country", "year", "measure")

# Recency is ordered by version, then by correction (`obs_id`) within it. `sent_at` is ignored.
RECENCY_COLUMNS = ("version", "obs_id")


def deduplicate(df: DataFrame) -> DataFrame:
    """Return one row per `obs_id`."""
    return deduplicate_with_counts(df).drop("copies")


def deduplicate_with_counts(
    df: DataFrame, gathered_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `obs_id`, with its occurrence count in `copies`.

    The output is clustered by the `gathered_by` columns, so each task gets few of their values.
    """
    # Grouping by the other columns too allows a hash aggregate. `value` is excluded because
    # grouping keys normalize -0.0 to 0.0.
    keys = [name for name in df.columns if name != "value"]
    aggregations = F.first("value").alias("value"), F.count("*").alias("copies")

    def count_duplicates(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregations).select(*df.columns, "copies")

    return reduce_by_key(
        df, [*gathered_by, "obs_id"], count_duplicates, in_ranges=bool(gathered_by)
    )


def _build_validation_rules(measures: Sequence[str]) -> dict[str, Column]:
    """Map each rejection reason to the condition a valid row must meet, in evaluation order."""
    return {
        "no_entity": is_not_blank(F.col("entity")),
        "bad_year": F.col("year").between(FIRST_YEAR, LAST_YEAR),
        "unknown_measure": (
            F.col("measure").isin(*measures) if measures else F.lit(True)
        ),
        "no_unit": F.col("unit").isNotNull(),
        "no_value": is_finite("value"),
    }


def validation_outcome() -> Column:
    """Return the name of the first validation rule a row fails, or `accepted`."""
    rules = _build_validation_rules(MEASURES)
    failures = [
        F.when(~condition.eqNullSafe(True), reason)
        for reason, condition in rules.items()
    ]
    return F.coalesce(*failures, F.lit("accepted"))


def filter_valid(observations: DataFrame, measures: Sequence[str] = ()) -> DataFrame:
    """Keep rows with a non-blank entity, a year in range, a unit and a finite value.

    If `measures` is given, keep only rows for those measures.
    """
    return reduce(
        DataFrame.where, _build_validation_rules(measures).values(), observations
    )


def harmonize_names(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `country`: the standard name for `entity`, or `entity` itself if no alias matches."""
    name_mapping = aliases.select(F.col("raw_name").alias("entity"), "standard_name")
    joined = lookup(df, name_mapping, ["entity"])
    return joined.select(
        *df.columns, F.coalesce("standard_name", "entity").alias("country")
    )


def is_carbon() -> Column:
    """Return whether a row's unit is a mass of carbon (`MtC`)."""
    return F.col("unit").eqNullSafe("MtC")


def carbon_to_co2(df: DataFrame) -> DataFrame:
    """Convert masses of carbon to masses of CO2. The conversion is idempotent."""
    value, unit = F.col("value"), F.col("unit")
    return df.withColumns(
        {
            "value": F.when(is_carbon(), value * CO2_PER_CARBON).otherwise(value),
            "unit": F.when(is_carbon(), "MtCO2").otherwise(unit),
        }
    )


def standardize(
    observations: DataFrame, aliases: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows with standard names and units, optionally limited to `measures`."""
    return carbon_to_co2(harmonize_names(filter_valid(observations, measures), aliases))


def merge_sources(
    df: DataFrame, measures: Sequence[str], fallback: str = FALLBACK_PROVIDER
) -> DataFrame:
    """Pivot rows of the given measures into a panel with every key from any provider.

    Each cell takes its latest value, but all other providers take precedence over `fallback`.
    """

    def latest_correction(name: str) -> Column:
        measure_obs_id = F.when(
            F.col("measure") == measures.index(name), F.col("obs_id")
        )
        return F.max_by("value", measure_obs_id).alias(name)

    def highest_priority_value(name: str) -> Column:
        priority = F.when(column(name).isNotNull(), F.struct("preferred", "version"))
        return F.max_by(column(name), priority).alias(name)

    def merge_versions(input_df: DataFrame) -> DataFrame:
        # Versions are strings, so comparing them needs a sort aggregate. Pivoting each version
        # with a hash aggregate first leaves only a fraction of the rows to sort.
        per_version = input_df.groupBy(*KEY_COLUMNS, "preferred", "version").agg(
            *map(latest_correction, measures)
        )
        return per_version.groupBy(*KEY_COLUMNS).agg(
            *map(highest_priority_value, measures)
        )

    is_preferred = (F.col("provider") != fallback).alias("preferred")
    measure_index = (
        F.array_position(F.lit(list(measures)), F.col("measure")) - 1
    ).alias("measure")
    projected = df.select(
        *KEY_COLUMNS, "obs_id", "value", measure_index, is_preferred, "version"
    )
    return reduce_by_key(projected, ["country"], merge_versions)


def pivot_provider_series(
    df: DataFrame, measure: str, preferred: str, fallback: str
) -> DataFrame:
    """Pivot two providers' latest values of a measure into `preferred` and `fallback` columns."""

    def latest_value(provider: str) -> Column:
        provider_record = F.when(
            F.col("provider") == provider, F.struct(*RECENCY_COLUMNS, "value")
        )
        return F.max(provider_record)["value"]

    return (
        df.filter(
            (F.col("measure") == measure) & F.col("provider").isin(preferred, fallback)
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            latest_value(preferred).alias("preferred"),
            latest_value(fallback).alias("fallback"),
        )
    )


def combine_sources(
    df: DataFrame, measure: str, preferred: str, fallback: str
) -> DataFrame:
    """Coalesce two providers' series year by year, adding the provider used and their ratio."""
    return pivot_provider_series(df, measure, preferred, fallback).select(
        *KEY_COLUMNS,
        F.coalesce("preferred", "fallback").alias(measure),
        F.when(F.col("preferred").isNotNull(), preferred)
        .otherwise(fallback)
        .alias("provider"),
        F.try_divide("fallback", "preferred").alias("fallback_ratio"),
    )


def upsert_cells(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into a panel, overwriting cells with non-null values and inserting new keys.

    The panel's `action` column tracks each row's status since the panel was first stored:
    `kept`, `updated` or `inserted`.
    """
    measures = [name for name in updates.columns if name not in KEY_COLUMNS]
    changes = updates.select(
        *KEY_COLUMNS, F.struct(*map(column, measures)).alias("_new")
    )
    action = F.col("action")
    new_values = F.col("_new")
    assignments = {
        name: F.coalesce(new_values[name], column(name)) for name in measures
    }
    assignments["action"] = (
        F.when(action.isNull(), "inserted")
        .when((action == "kept") & new_values.isNotNull(), "updated")
        .otherwise(action)
    )
    joined = join_with_partitions(
        panel, changes, KEY_COLUMNS, "full", estimate_partition_count(panel, changes)
    )
    return joined.withColumns(assignments).drop("_new")
