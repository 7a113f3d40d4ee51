"""Helpers for referencing and reshaping columns."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with this literal name. A Column argument is returned unchanged."""
    return F.col(quoted(name)) if isinstance(name, str) else name


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so the optimizer cannot inline it into each later use.

    Filters and lambdas otherwise re-evaluate the whole expression, which is costly for parsing.
    """
    return F.explode(F.array(expr))


def unpivot_fields(
    label: str, names: Iterable[str], fields: Callable[[str], Mapping[str, Column]]
) -> Column:
    """Unpivot into one row per name, with the name in column `label` followed by `fields(name)`."""
    structs = [
        F.struct(
            F.lit(name).alias(label),
            *(value.alias(field) for field, value in fields(name).items()),
        )
        for name in names
    ]
    return F.inline(F.array(*structs))


def explode_findings(conditions: Mapping[str, Column]) -> Column:
    """Return a `finding` column with one row for each named condition that is true."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*names))).alias("finding")
