"""Aggregate entities into region, income group and world totals without double counting.

Only leaf entities count towards totals: countries, transport sectors and one-off events.
Provider-reported aggregates and names missing from the entity register are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import column, unpivot_fields
from yearweave.functions.numbers import present, safe_ratio
from yearweave.operators.graph import reach
from yearweave.operators.layout import normalize_missing
from yearweave.schema import KEY_COLUMNS, WORLD


def filter_leaf_entities(entities: DataFrame) -> DataFrame:
    """Return the leaf entities, which are the ones that count towards totals."""
    return entities.filter(F.col("kind") == "leaf")


def filter_leaf_rows(df: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the rows whose `country` is a leaf entity."""
    return df.join(filter_leaf_entities(entities), "country", "left_semi")


def filter_reported_world(panel: DataFrame) -> DataFrame:
    """Return the rows with provider-reported world totals."""
    return panel.filter(F.col("country") == WORLD)


def select_world_rows(
    leaf_rows: DataFrame, panel: DataFrame, reported: Sequence[str]
) -> DataFrame:
    """Return rows that sum to yearly world totals, using the world's own for `reported` measures."""
    reported_world = filter_reported_world(panel).select(*KEY_COLUMNS, *reported)
    return leaf_rows.drop(*reported).unionByName(
        reported_world, allowMissingColumns=True
    )


def direct_members(
    groups: DataFrame, memberships: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return `group_name` and `country` for the direct leaf members of each non-exclusion group."""
    members = memberships.join(_filter_base_groups(groups), "group_name", "left_semi")
    return filter_leaf_rows(members.distinct(), entities)


def members_excluding(
    groups: DataFrame, memberships: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return each exclusion group's members: the leaves of its base group not in `excluded`."""
    base_memberships = memberships.withColumnRenamed("group_name", "base_group")
    is_excluded = F.array_contains("excluded", F.col("country")).eqNullSafe(True)
    members = base_memberships.join(groups, "base_group").filter(~is_excluded)
    return filter_leaf_rows(
        members.select("group_name", "country").distinct(), entities
    )


def nested_members(
    groups: DataFrame, memberships: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the deduplicated members of each group, including those of its descendant groups."""
    base_groups = _filter_base_groups(groups)
    seeds = base_groups.select(
        F.col("group_name").alias("label"), F.col("group_name").alias("node")
    )
    edges = base_groups.filter(F.col("parent_group").isNotNull()).select(
        F.col("parent_group").alias("source"), F.col("group_name").alias("target")
    )
    closure = reach(seeds, edges).withColumnRenamed("label", "group_name")
    members = memberships.withColumnRenamed("group_name", "node").join(closure, "node")
    return filter_leaf_rows(
        members.select("group_name", "country").distinct(), entities
    )


def compute_group_totals(
    panel: DataFrame, members: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Count member rows and sum each measure's non-missing values per group and year.

    Partial aggregation runs before the shuffle, so large groups do not cause skew.
    """
    values = normalize_missing(panel.select(*KEY_COLUMNS, *map(column, measures)))
    return (
        values.join(members, "country")
        .groupBy("group_name", "year")
        .agg(F.count("*").alias("members"), *_sum_measures(measures))
    )


def compute_group_coverage(
    panel: DataFrame,
    members: DataFrame,
    denominators: DataFrame,
    measures: Sequence[str],
) -> DataFrame:
    """Compute each group total's coverage: `reporters` out of `members`, and population share.

    Totals skip missing values, so a total with few reporters understates its group. The population
    percentage is null unless that year's population is known for every member.
    """
    population = (
        denominators.filter(F.col("population") > 0)
        .select(*KEY_COLUMNS, "population")
        .distinct()
    )
    group_sizes = members.groupBy("group_name").agg(F.count("*").alias("members"))
    group_population = population.join(members, "country").groupBy("group_name", "year")
    group_population = group_population.agg(
        F.count("*").alias("counted"), F.sum("population").alias("everyone")
    )

    def build_coverage_aggs(measure: str) -> dict[str, Column]:
        covered_population = F.when(present(measure).isNotNull(), F.col("population"))
        return {
            "reporters": F.count(present(measure)),
            "covered": F.sum(covered_population),
        }

    coverage_pct = safe_ratio(F.col("covered"), F.col("everyone"), 100.0)
    return (
        panel.select(*KEY_COLUMNS, *map(column, measures))
        .join(population, list(KEY_COLUMNS), "left")
        .join(members, "country")
        .groupBy("group_name", "year")
        .agg(unpivot_fields("measure", measures, build_coverage_aggs))
        .filter(F.col("reporters") > 0)
        .join(group_population, ["group_name", "year"], "left")
        .join(group_sizes, "group_name")
        .withColumn(
            "people_covered_prct",
            F.when(F.col("counted") == F.col("members"), coverage_pct),
        )
        .select(
            "group_name",
            "year",
            "measure",
            "members",
            "reporters",
            "people_covered_prct",
        )
    )


def world_totals(
    panel: DataFrame, entities: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare the sum over all leaf entities with the reported world total, per year and measure."""

    def build_total_aggs(measure: str) -> dict[str, Column]:
        leaf_value = F.when(F.col("kind") == "leaf", present(measure))
        world_value = F.when(F.col("country") == WORLD, present(measure))
        return {
            "reporters": F.count(leaf_value),
            "total": F.sum(leaf_value),
            "reported": F.max(world_value),
        }

    return (
        panel.join(entities.select("country", "kind"), "country", "left")
        .groupBy("year")
        .agg(unpivot_fields("measure", measures, build_total_aggs))
        .filter(F.coalesce("total", "reported").isNotNull())
        .withColumn("reported_ratio", F.try_divide("reported", "total"))
    )


def roll_up_entities(
    panel: DataFrame, entities: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Roll up one-off events into their parent country.

    Event rows are kept with `kind` set to `folded` so that downstream totals skip them. Only the
    rows of events and their parent countries are aggregated; all others pass through.
    """
    values = normalize_missing(panel.select(*KEY_COLUMNS, *map(column, measures)))
    joined = values.join(build_rollup_register(entities), "country", "left")
    passthrough = joined.filter(~F.col("country").eqNullSafe(F.col("counted_under")))
    parent_totals = (
        joined.filter(F.col("counted_under").isNotNull())
        .groupBy(F.col("counted_under").alias("country"), "year")
        .agg(F.lit("leaf").alias("kind"), *_sum_measures(measures))
    )
    return parent_totals.unionByName(passthrough.drop("counted_under"))


def build_rollup_register(entities: DataFrame) -> DataFrame:
    """Return each entity's post-rollup `kind`, plus `counted_under` for events and their parents."""
    rollup_key = F.when(F.col("kind") == "leaf", F.coalesce("fold_into", "country"))
    is_event = F.col("fold_into").isNotNull()
    parents = (
        entities.groupBy(rollup_key.alias("counted_under"))
        .agg((F.bool_or(is_event) & F.bool_or(~is_event)).alias("has_event_and_host"))
        .filter("has_event_and_host")
    )
    kind = F.when(F.col("country") != F.col("counted_under"), "folded").otherwise(
        F.col("kind")
    )
    return entities.join(parents, rollup_key == F.col("counted_under"), "left").select(
        "country", kind.alias("kind"), "counted_under"
    )


def _filter_base_groups(groups: DataFrame) -> DataFrame:
    return groups.filter(F.col("base_group").isNull())


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [F.sum(column(name)).alias(name) for name in measures]
