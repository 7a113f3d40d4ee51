"""Extend one provider's series with another's without introducing a level shift.

Providers use different methodologies, so their figures differ by a factor. Filling gaps with the
fallback's raw values makes that factor look like growth. Ratio splicing instead keeps the level of
the preferred series and uses only the fallback's relative changes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_positive, present


def splice_series(
    panel: DataFrame, preferred_col: str, fallback_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`: `preferred_col` with its gaps filled from a rescaled `fallback_col`.

    Each gap is anchored to the country's nearest year in which both columns are positive and
    finite, with ties going to the earlier year. The fallback value is multiplied by their ratio in
    that year, reported as `splice_factor` alongside `anchor_year`. If there is no such year, the
    fallback is used unscaled and both are null. NaN is treated as missing, and the input must have
    at most one row per country and year.

    The panel is shuffled once, by country.
    """
    preferred = present(preferred_col)
    fallback = present(fallback_col)
    year = F.col("year")
    ratio = F.try_divide(preferred, fallback).alias("ratio")
    anchor = F.when(is_positive(preferred, fallback), F.struct(year, ratio))

    # Running frames in both directions take linear time. An unbounded following frame would not.
    window = Window.partitionBy("country").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    orders = {"_earlier": year.asc(), "_later": year.desc()}
    anchor_cols = {
        name: F.last(anchor, True).over(window.orderBy(orders[name])) for name in orders
    }
    earlier, later = map(F.col, anchor_cols)
    is_later_nearer = earlier.isNull() | (later["year"] - year < year - earlier["year"])
    nearest = F.when(is_later_nearer, later).otherwise(earlier)
    fill_anchor = F.when(preferred.isNull() & fallback.isNotNull(), nearest)
    spliced_cols = {
        output_col: F.coalesce(preferred, fallback * fill_anchor["ratio"], fallback),
        "anchor_year": fill_anchor["year"],
        "splice_factor": fill_anchor["ratio"],
    }
    return panel.withColumns(anchor_cols).withColumns(spliced_cols).drop(*anchor_cols)
