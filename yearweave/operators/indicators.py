"""Derive indicators from a panel's measures, and from other indicators.

Formulas form a dependency graph that is evaluated in layers. Every window is partitioned by country
and ordered by year, and the world divisors for shares are precomputed with one row per year. The
panel is therefore shuffled at most once, by country, regardless of formula count or nesting depth.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.columns import column
from yearweave.functions.numbers import present, safe_ratio
from yearweave.operators.formulas import (
    PERCENT,
    PUBLISHED_FORMULAS,
    Formula,
    resolve_dependencies,
    sort_into_layers,
)
from yearweave.operators.layout import country_year_window, previous_year_value
from yearweave.schema import WORLD

_ADDITIVE_OPERATIONS = ("sum", "difference")
_SHARE_OPERATIONS = ("share", "cumulative_share")
_WINDOW_OPERATIONS = ("change", "growth", "cumulative", "cumulative_share")

_FormulaGraph = Mapping[str, Formula]


def growth_abs(value: Column) -> Column:
    """Return the year-over-year change."""
    return value - previous_year_value(value)


def growth_pct(value: Column, factor: float = PERCENT) -> Column:
    """Return the year-over-year change relative to the previous year's signed value."""
    previous = previous_year_value(value)
    return safe_ratio(value - previous, previous, factor)


def cumulative_sum(value: Column) -> Column:
    """Return the running total per country. A null value yields null without resetting the total."""
    return F.when(value.isNotNull(), _running_total(value))


def derive_indicators(
    panel: DataFrame, formulas: Sequence[Formula], world_rows: DataFrame | None = None
) -> DataFrame:
    """Add one column per formula. A missing operand or a zero divisor gives null.

    An operand is a column, another of the formulas, or any published indicator. Circular
    dependencies raise ValueError.

    Shares require `world_rows`: rows with the panel's measures that sum to yearly world totals.
    Only measures, and their sums and differences, are aggregated. Everything else is derived from
    those totals, so world emissions per capita are world emissions divided by world population.
    """
    requested = {formula.name: formula for formula in formulas}
    if conflicts := requested.keys() & panel.columns:
        raise ValueError(f"The panel already has columns {sorted(conflicts)}")
    registry = {
        name: f
        for name, f in (PUBLISHED_FORMULAS | requested).items()
        if name not in panel.columns
    }
    graph = resolve_dependencies(requested, registry)
    if unknown := _get_operand_names(graph).difference(graph, panel.columns):
        raise ValueError(f"Unknown operands: {sorted(unknown)}")

    df = panel
    if shares := {
        name: f for name, f in graph.items() if f.operation in _SHARE_OPERATIONS
    }:
        if world_rows is None:
            raise ValueError("Shares of the world need world_rows")
        # Safe to broadcast: one row per calendar year, regardless of the number of entities.
        world_divisors = F.broadcast(
            _compute_world_divisors(world_rows, panel.select("year"), shares, graph)
        )
        if any(formula.operation in _WINDOW_OPERATIONS for formula in graph.values()):
            # Repartition before the join to keep the world divisor columns out of the shuffle.
            df = df.repartition("country")
        df = df.join(world_divisors, "year", "left")
    derived = _apply_formulas(df, graph, lambda share: column(_divisor_name(share)))
    return derived.select(*map(column, (*panel.columns, *requested)))


def _get_operand_names(graph: _FormulaGraph) -> set[str]:
    return {name for formula in graph.values() for name in formula.operands}


def _resolve_operand(name: str, graph: _FormulaGraph) -> Column:
    return column(name) if name in graph else present(name)


def _running_total(value: Column) -> Column:
    return F.sum(value).over(
        country_year_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _apply_formulas(
    df: DataFrame, graph: _FormulaGraph, get_divisor: Callable[[Formula], Column]
) -> DataFrame:
    """Add a column per formula in the graph. `get_divisor` returns a share's world divisor."""

    def evaluate(formula: Formula) -> Column:
        factor = formula.factor
        operands = [_resolve_operand(name, graph) for name in formula.operands]
        match formula.operation, operands:
            case "sum", [left, right]:
                return (left + right) * factor
            case "difference", [left, right]:
                return (left - right) * factor
            case "ratio", [numerator, denominator]:
                return safe_ratio(numerator, denominator, factor)
            case "change", [value]:
                return growth_abs(value) * factor
            case "growth", [value]:
                return growth_pct(value, factor)
            case "cumulative", [value]:
                return cumulative_sum(value) * factor
            case "share", [value]:
                return safe_ratio(value, get_divisor(formula), factor)
            case "cumulative_share", [value]:
                return safe_ratio(cumulative_sum(value), get_divisor(formula), factor)
        raise ValueError(f"Unknown operation or wrong number of operands: {formula}")

    for layer in sort_into_layers(graph):
        df = df.select(
            "*", *(evaluate(formula).alias(formula.name) for formula in layer)
        )
    return df


def _compute_world_divisors(
    world_rows: DataFrame, years: DataFrame, shares: _FormulaGraph, graph: _FormulaGraph
) -> DataFrame:
    """Compute each share's divisor per year. Cumulative divisors also cover all of `years`."""
    post_agg_formulas = {}
    for layer in sort_into_layers(
        resolve_dependencies(_get_operand_names(shares), graph)
    ):
        for formula in layer:
            if (
                formula.operation not in _ADDITIVE_OPERATIONS
                or post_agg_formulas.keys() & formula.operands
            ):
                post_agg_formulas[formula.name] = formula
    sum_columns = sorted(
        _get_operand_names(shares | post_agg_formulas) - post_agg_formulas.keys()
    )

    values = _apply_formulas(
        world_rows, resolve_dependencies(sum_columns, graph), _share_divisor
    )
    values = values.select(
        "year", *(_resolve_operand(name, graph).alias(name) for name in sum_columns)
    )
    if any(share.operation == "cumulative_share" for share in shares.values()):
        values = values.unionByName(years, allowMissingColumns=True)
    totals = values.groupBy("year").agg(
        *(F.sum(column(name)).alias(name) for name in sum_columns)
    )
    # Treat the world as a single country, so its window partition has one row per calendar year.
    world = _apply_formulas(
        totals.withColumn("country", F.lit(WORLD)), post_agg_formulas, _share_divisor
    )
    return world.select(
        "year", *(_share_divisor(f).alias(_divisor_name(f)) for f in shares.values())
    )


def _share_divisor(share: Formula) -> Column:
    value = column(share.operands[0])
    return _running_total(value) if share.operation == "cumulative_share" else value


def _divisor_name(share: Formula) -> str:
    return f"_world_{share.name}"
