"""Inequality metrics for per-capita emissions across the world's population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_finite
from yearweave.operators.indicators import cumulative_sum
from yearweave.operators.ordering import with_running_sum
from yearweave.operators.trends import co2_per_capita
from yearweave.schema import KEY_COLUMNS
from yearweave.workspace import materialize


def compute_emissions_inequality(panel: DataFrame) -> DataFrame:
    """Compute the population-weighted mean, exact percentiles and Gini coefficient per year.

    With entities sorted by per-capita emissions, the pairwise Gini sum reduces to a running sum of
    population: each level's emissions are weighted by the population below it minus that above it.
    """
    levels = materialize(
        _filter_valid_rows(panel)
        .groupBy("year", co2_per_capita().alias("level"))
        .agg(F.count("*").alias("places"), F.sum("population").alias("weight"))
    )
    # Safe to broadcast: one row per calendar year.
    totals = levels.groupBy("year").agg(
        F.sum("places").alias("countries"), F.sum("weight").alias("people")
    )
    level, weight, total_weight, cum_weight = map(
        F.col, ("level", "weight", "people", "so_far")
    )
    weight_below = cum_weight - weight
    weight_above = total_weight - cum_weight
    emissions = level * weight

    def weighted_percentile(percent: int) -> Column:
        meets_threshold = (
            cum_weight.cast("decimal(20)") * 100
            >= total_weight.cast("decimal(20)") * percent
        )
        return F.min(F.when(meets_threshold, level)).alias(f"p{percent}")

    return (
        with_running_sum(levels, "so_far", weight, order=["level"], group=["year"])
        .join(F.broadcast(totals.filter(F.col("countries") >= 2)), "year")
        .groupBy("year", "countries", "people")
        .agg(
            (F.sum(emissions) / total_weight).alias("mean_per_capita"),
            *map(weighted_percentile, (10, 50, 90)),
            F.try_divide(
                F.sum(emissions * (weight_below - weight_above)),
                F.sum(emissions) * total_weight,
            ).alias("gini"),
        )
    )


def compute_fair_shares(panel: DataFrame) -> DataFrame:
    """Compare each entity's cumulative emissions with an equal per-capita share of yearly totals."""
    valid_df = _filter_valid_rows(panel)
    # Safe to broadcast: one row per calendar year.
    world_totals = valid_df.groupBy("year").agg(
        F.sum("co2").alias("world_co2"),
        F.sum(F.col("population").cast("double")).alias("people"),
    )
    fair_co2 = F.col("population") * F.col("world_co2") / F.col("people")
    cumulative_co2 = cumulative_sum(F.col("co2"))
    cumulative_fair_co2 = cumulative_sum(fair_co2)
    totals = valid_df.join(F.broadcast(world_totals), "year").select(
        *KEY_COLUMNS,
        fair_co2.alias("fair_co2"),
        cumulative_co2.alias("cumulative_co2"),
        cumulative_fair_co2.alias("cumulative_fair_co2"),
    )
    fair_share_ratio = F.try_divide("cumulative_co2", "cumulative_fair_co2")
    return totals.withColumn("fair_share_ratio", fair_share_ratio)


def _filter_valid_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(
        (F.col("population") > 0) & (F.col("co2") >= 0) & is_finite("co2")
    )
