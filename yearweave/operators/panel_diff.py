"""Compare two versions of a panel cell by cell."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import present
from yearweave.operators.balance import lookup
from yearweave.schema import KEY_COLUMNS
from yearweave.workspace import create_literal_df

CHANGE_TYPES = ("added", "removed", "revised", "unchanged")

# Allow half a unit of the last published decimal, plus floating-point error from summation order.
_ABSOLUTE_TOLERANCE = 0.0005
_RELATIVE_TOLERANCE = 1e-6


def compare_cells(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `old_value`, `new_value` and `change` for each cell in either panel.

    Cells missing from both panels are omitted. The panels are joined as one row per country, so
    inputs already partitioned by country are not shuffled.
    """

    def collect_by_country(panel: DataFrame, side: str) -> DataFrame:
        values_df = panel.select(
            *KEY_COLUMNS, F.array(*map(present, columns)).alias("values")
        )
        values_by_year = F.map_from_entries(F.collect_list(F.struct("year", "values")))
        return values_df.groupBy("country").agg(values_by_year.alias(side))

    def pair_values(_: Column, old_values: Column, new_values: Column) -> Column:
        return F.struct(old_values.alias("old"), new_values.alias("new"))

    joined = collect_by_country(old, "old").join(
        collect_by_country(new, "new"), "country", "full"
    )
    pairs_by_year = F.map_zip_with(
        *(F.coalesce(side, F.create_map()) for side in ("old", "new")), pair_values
    )
    paired = joined.select("country", F.explode(pairs_by_year).alias("year", "sides"))
    paired = paired.select(*KEY_COLUMNS, "sides.*")
    exploded = paired.select(
        "*", F.posexplode(F.lit(list(columns))).alias("index", "column_name")
    )
    value_cols = (
        F.col(side)[F.col("index")].alias(f"{side}_value") for side in ("old", "new")
    )

    old_value = F.col("old_value")
    new_value = F.col("new_value")
    tolerance = _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(old_value)
    change = (
        F.when(old_value.isNull(), "added")
        .when(new_value.isNull(), "removed")
        .when(
            (old_value != new_value) & (F.abs(new_value - old_value) > tolerance),
            "revised",
        )
        .otherwise("unchanged")
    )
    return (
        exploded.select(*KEY_COLUMNS, "column_name", *value_cols)
        .filter(old_value.isNotNull() | new_value.isNotNull())
        .withColumn("change", change)
    )


def summarize_changes(
    cells: DataFrame, columns: Sequence[str], regions: DataFrame
) -> DataFrame:
    """Count compared cells by change type for every column and `scope`, including zero counts.

    The scope is `region` for names in the single-column `regions` DataFrame and `place` otherwise.
    The `countries` count and `earliest_year` cover changed cells only.
    """
    change = F.col("change")
    per_country = cells.groupBy("country", "column_name").agg(
        *(
            F.count_if(change == change_type).alias(change_type)
            for change_type in CHANGE_TYPES
        ),
        F.min(F.when(change != "unchanged", F.col("year"))).alias("earliest_year"),
    )
    scopes = regions.toDF("country").withColumn("scope", F.lit("region"))
    scoped = lookup(per_country, scopes, ["country"]).fillna({"scope": "place"})
    counts = scoped.groupBy("column_name", "scope").agg(
        *(F.sum(change_type).alias(change_type) for change_type in CHANGE_TYPES),
        F.count("earliest_year").alias("countries"),
        F.min("earliest_year").alias("earliest_year"),
    )
    pairs = product(columns, ("place", "region"))
    grid = create_literal_df(
        cells.sparkSession, pairs, "column_name string, scope string"
    )
    return grid.join(counts, grid.columns, "left").fillna(
        0, [*CHANGE_TYPES, "countries"]
    )
