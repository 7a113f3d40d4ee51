"""Profile the provider feed using sketches whose size is independent of the data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_finite
from yearweave.operators.balance import reduce_by_key

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def compute_value_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the value count, range and approximate quantiles per provider, measure and unit."""
    group_cols = ("provider", "measure", "unit")
    valid_df = observations.filter(F.col("unit").isNotNull() & is_finite("value"))
    quantiles = F.percentile_approx("value", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        reduce_by_key(
            valid_df.select("obs_id", *group_cols, "value"),
            ["obs_id"],
            lambda df: df.distinct(),
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("value").alias("max_value"),
        )
    )


def estimate_feed_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct entity names and cells per version, per provider and overall.

    HyperLogLog sketches are built once per provider version, then merged for the wider scopes.
    """
    has_entity_and_year = F.col("entity").isNotNull() & F.col("year").isNotNull()
    version_sketches = (
        observations.filter(has_entity_and_year & is_finite("value"))
        .groupBy("provider", "version")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("entity"), _SKETCH_BITS).alias("names"),
            F.hll_sketch_agg(
                F.xxhash64("entity", "year", "measure"), _SKETCH_BITS
            ).alias("cells"),
        )
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    def aggregate_scope(scope: str, *keys: str) -> DataFrame:
        merged = version_sketches.groupBy(*keys).agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            estimate_distinct("names"),
            estimate_distinct("cells"),
        )
        key_cols = [
            key if key in keys else F.lit("").alias(key)
            for key in ("provider", "version")
        ]
        return merged.select(
            F.lit(scope).alias("scope"), *key_cols, "row_count", "names", "cells"
        )

    by_version = aggregate_scope("version", "provider", "version")
    return by_version.union(aggregate_scope("provider", "provider")).union(
        aggregate_scope("all")
    )
