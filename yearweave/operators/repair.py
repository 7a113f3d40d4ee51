"""Clean a panel for release and record every change in an audit log."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.columns import column, unpivot_fields
from yearweave.operators.data_checks import is_empty_row
from yearweave.operators.layout import normalize_missing, order_columns
from yearweave.operators.names import apply_renames
from yearweave.schema import KEY_COLUMNS
from yearweave.workspace import materialize


class RepairResult(NamedTuple):
    """Output tables of `repair_panel`."""

    repaired_panel: DataFrame
    """One row per country and year. `blanked` counts the values nulled in its source rows."""
    panel_quarantine: DataFrame
    """Quarantined rows with their original values and the rejection `reason`."""
    repair_log: DataFrame
    """One row per `change`: the original `country` and `year`, column, and old and new values."""


def repair_panel(
    panel: DataFrame, aliases: DataFrame, non_negative: Sequence[str]
) -> RepairResult:
    """Null out negative values, apply renames, and quarantine empty rows and invalid names.

    Rows that end up with the same country and year are merged. Each column takes its first
    non-null value, starting with the row that was not renamed, then in order of original name.
    """
    panel = normalize_missing(order_columns(panel))
    checked_cols = [name for name in non_negative if name in panel.columns]
    negatives = F.filter(F.array(*map(column, checked_cols)), lambda value: value < 0)
    cleaned = panel.withColumns(
        {
            "_old": F.struct(*map(column, panel.columns)),
            "blanked": F.size(negatives),
            **{name: F.when(column(name) >= 0, column(name)) for name in checked_cols},
        }
    )
    reason = F.when(is_empty_row(panel), "empty_row").otherwise(F.col("reason"))
    flagged = materialize(
        apply_renames(cleaned, aliases, "country").withColumn("reason", reason)
    )

    value_cols = [name for name in panel.columns if name not in KEY_COLUMNS]
    rank = F.struct(F.col("country") != F.col("_old.country"), "_old.country")
    first_values = [
        F.min_by(column(n), F.when(column(n).isNotNull(), rank)).alias(n)
        for n in value_cols
    ]
    valid_df = flagged.filter("reason IS NULL")
    n_nulled = F.sum("blanked").cast("int").alias("blanked")
    n_rows = F.count("*").alias("_rows")
    repaired = materialize(
        valid_df.groupBy(*KEY_COLUMNS).agg(*first_values, n_nulled, n_rows)
    )

    merged = repaired.filter("_rows > 1").select(
        *KEY_COLUMNS, F.struct(*map(column, value_cols)).alias("_new")
    )
    original = F.col("_old")
    current = F.struct(*map(column, panel.columns))
    change_log = (
        _build_change_log(flagged, "blanked", checked_cols, original, current)
        .union(_build_change_log(valid_df, "renamed", ["country"], original, current))
        .union(
            _build_change_log(
                valid_df.join(merged, list(KEY_COLUMNS)),
                "overruled",
                value_cols,
                current,
                "_new",
            )
        )
    )
    quarantine = flagged.filter("reason IS NOT NULL").select("_old.*", "reason")
    return RepairResult(repaired.drop("_rows"), quarantine, change_log)


def _build_change_log(
    df: DataFrame,
    change_type: str,
    fields: Sequence[str],
    before: Column,
    after: Column | str,
) -> DataFrame:
    """Return a log row for each of `fields` that is non-null in `before` and differs in `after`."""

    def old_and_new_values(name: str) -> dict[str, Column]:
        return {
            f"{side}_value": F.col(side)[name].cast("string") for side in ("old", "new")
        }

    paired = df.select(
        "_old.country", "year", before.alias("old"), column(after).alias("new")
    )
    entries = paired.select(
        *KEY_COLUMNS,
        F.lit(change_type).alias("change"),
        unpivot_fields("column_name", fields, old_and_new_values),
    )
    return entries.filter(
        "old_value IS NOT NULL AND old_value IS DISTINCT FROM new_value"
    )
