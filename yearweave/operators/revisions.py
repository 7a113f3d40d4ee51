"""Track how provider values change between versions.

Each cell is reduced to one row per version before any window function is applied.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearweave.operators.balance import greatest_per_key, reduce_by_key
from yearweave.operators.observations import PROVIDER_CELL_KEYS, RECENCY_COLUMNS


def revision_history(df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per cell and run of versions with equal value and unit."""
    observations = df.select(*PROVIDER_CELL_KEYS, *RECENCY_COLUMNS, "value", "unit")
    return reduce_by_key(observations, PROVIDER_CELL_KEYS, _collapse_unchanged_runs)


def _collapse_unchanged_runs(statements: DataFrame) -> DataFrame:
    latest_per_version = greatest_per_key(
        statements, (*PROVIDER_CELL_KEYS, "version"), ["obs_id"]
    )
    window = _edition_window()
    value_and_unit = F.struct("value", "unit")
    run_starts = latest_per_version.withColumns(
        {
            "changed": ~value_and_unit.eqNullSafe(F.lag(value_and_unit).over(window)),
            "number": F.row_number().over(window),
            "past_last": F.count("*").over(Window.partitionBy(*PROVIDER_CELL_KEYS)) + 1,
        }
    ).filter("changed")
    next_start = F.coalesce(F.lead("number").over(window), F.col("past_last"))
    return run_starts.select(
        *PROVIDER_CELL_KEYS,
        F.col("version").alias("valid_from"),
        F.lead("version").over(window).alias("valid_to"),
        "value",
        "unit",
        (next_start - F.col("number")).cast("int").alias("editions"),
    )


def values_as_of(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each cell's latest value among rows sent before `cutoff`, and its current value."""
    versioned_value = F.struct(*RECENCY_COLUMNS, "value")

    def aggregate_snapshots(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*PROVIDER_CELL_KEYS).agg(
            F.max(F.when(F.col("was_known"), versioned_value)).alias("earlier"),
            F.max(versioned_value).alias("today"),
        )

    is_before_cutoff = (F.col("sent_at") < cutoff).alias("was_known")
    observations = df.select(
        *PROVIDER_CELL_KEYS, *RECENCY_COLUMNS, "value", is_before_cutoff
    )
    return (
        reduce_by_key(observations, PROVIDER_CELL_KEYS, aggregate_snapshots)
        .filter(F.col("earlier").isNotNull())
        .select(
            *PROVIDER_CELL_KEYS,
            F.col("earlier.version").alias("version_then"),
            F.col("earlier.value").alias("value_then"),
            F.col("today.version").alias("version_now"),
            F.col("today.value").alias("value_now"),
        )
    )


def revision_impact(df: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Summarize new and revised cells per provider, version and measure.

    A cell counts as revised if its relative change exceeds `tolerance`.
    """

    def with_previous_value(input_df: DataFrame) -> DataFrame:
        grouped = input_df.groupBy(*PROVIDER_CELL_KEYS, "version")
        latest_per_version = grouped.agg(F.max_by("value", "obs_id").alias("value"))
        return latest_per_version.withColumn(
            "previous", F.lag("value").over(_edition_window())
        )

    abs_change = F.abs(F.col("value") - F.col("previous"))
    is_revised = abs_change > tolerance * F.abs("previous")
    return (
        reduce_by_key(
            df.select(*PROVIDER_CELL_KEYS, *RECENCY_COLUMNS, "value"),
            PROVIDER_CELL_KEYS,
            with_previous_value,
        )
        .groupBy("provider", "version", "measure")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.col("previous").isNull()).alias("new_cells"),
            F.count_if(is_revised).alias("revised_cells"),
            F.count_distinct(F.when(is_revised, F.col("country"))).alias(
                "revised_countries"
            ),
            F.min(F.when(is_revised, F.col("year"))).alias("earliest_revised_year"),
            F.avg(F.when(is_revised, abs_change)).alias("mean_revision"),
        )
    )


def _edition_window() -> WindowSpec:
    return Window.partitionBy(*PROVIDER_CELL_KEYS).orderBy("version")
