"""Definitions of the derived columns of the published dataset."""

from collections.abc import Iterable, Mapping
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame

from yearweave.schema import ENERGY_COLUMN


class Formula(NamedTuple):
    """A derived column: `factor` times the result of `operation` on the `operands`.

    `sum`, `difference` and `ratio` take two operands; `change`, `growth`, `cumulative`, `share`
    and `cumulative_share` take one. An operand is a column or another formula's result.
    """

    name: str
    operation: str
    operands: tuple[str, ...]
    factor: float = 1.0


PERCENT = 100.0
TONNES_PER_MEGATONNE = 1e6
KILOGRAMS_PER_MEGATONNE = 1e9
KWH_PER_TWH = 1e9

# Limits table width, since each formula becomes a column of the same table.
_MAX_FORMULAS = 2_000


def _build_formula_family(
    name_template: str,
    operation: str,
    stem_map: Mapping[str, str],
    factor: float,
    *divisor: str,
) -> tuple[Formula, ...]:
    return tuple(
        Formula(name_template.format(stem), operation, (measure, *divisor), factor)
        for stem, measure in stem_map.items()
    )


def _build_stem_map(*measures: str, **aliases: str) -> dict[str, str]:
    """Map the stems used in derived column names to measures. Most stems are the measure name."""
    return {name: name for name in measures} | aliases


_TOTAL_STEMS = _build_stem_map("co2", "co2_including_luc")
_FUEL_STEMS = _build_stem_map(
    "cement_co2",
    "coal_co2",
    "flaring_co2",
    "gas_co2",
    "oil_co2",
    other_co2="other_industry_co2",
)
_EMISSION_STEMS = (
    _TOTAL_STEMS | _FUEL_STEMS | _build_stem_map(luc_co2="land_use_change_co2")
)
_PER_CAPITA_STEMS = (_TOTAL_STEMS | _FUEL_STEMS) | _build_stem_map(
    "consumption_co2",
    "land_use_change_co2",
    "methane",
    "nitrous_oxide",
    ghg="total_ghg",
    ghg_excluding_lucf="total_ghg_excluding_lucf",
)
_PER_GDP_STEMS = _TOTAL_STEMS | _build_stem_map("consumption_co2")

INCLUDING_LAND_USE = Formula("co2_including_luc", "sum", ("co2", "land_use_change_co2"))
NET_TRADE = Formula("trade_co2", "difference", ("consumption_co2", "co2"))
TRADE_SHARE = Formula("trade_co2_share", "ratio", ("trade_co2", "co2"), PERCENT)
PER_CAPITA = (
    *_build_formula_family(
        "{}_per_capita", "ratio", _PER_CAPITA_STEMS, TONNES_PER_MEGATONNE, "population"
    ),
    Formula("energy_per_capita", "ratio", (ENERGY_COLUMN, "population"), KWH_PER_TWH),
)
PER_GDP = (
    *_build_formula_family(
        "{}_per_gdp", "ratio", _PER_GDP_STEMS, KILOGRAMS_PER_MEGATONNE, "gdp"
    ),
    Formula("energy_per_gdp", "ratio", (ENERGY_COLUMN, "gdp"), KWH_PER_TWH),
)
# No unit conversion needed: million tonnes per terawatt-hour equals kilograms per kilowatt-hour.
PER_UNIT_ENERGY = _build_formula_family(
    "{}_per_unit_energy", "ratio", _TOTAL_STEMS, 1.0, ENERGY_COLUMN
)
GROWTH = (
    *_build_formula_family("{}_growth_abs", "change", _TOTAL_STEMS, 1.0),
    *_build_formula_family("{}_growth_prct", "growth", _TOTAL_STEMS, PERCENT),
)
CUMULATIVE = _build_formula_family("cumulative_{}", "cumulative", _EMISSION_STEMS, 1.0)
GLOBAL_SHARES = _build_formula_family(
    "share_global_{}", "share", _EMISSION_STEMS, PERCENT
)
CUMULATIVE_SHARES = _build_formula_family(
    "share_global_cumulative_{}", "cumulative_share", _EMISSION_STEMS, PERCENT
)
WARMING_SHARE = Formula(
    "share_of_temperature_change_from_ghg",
    "share",
    ("temperature_change_from_ghg",),
    PERCENT,
)

PUBLISHED_FORMULAS = {
    formula.name: formula
    for formula in (
        INCLUDING_LAND_USE,
        NET_TRADE,
        TRADE_SHARE,
        *PER_CAPITA,
        *PER_GDP,
        *PER_UNIT_ENERGY,
        *GROWTH,
        *CUMULATIVE,
        *GLOBAL_SHARES,
        *CUMULATIVE_SHARES,
        WARMING_SHARE,
    )
}

# Indicators derived from other indicators. They are not part of the published dataset.
TRENDS = (
    Formula("co2_growth_acceleration", "change", ("co2_growth_prct",)),
    Formula("co2_per_capita_growth_prct", "growth", ("co2_per_capita",), PERCENT),
    Formula("co2_per_capita_vs_world", "share", ("co2_per_capita",), PERCENT),
    Formula("co2_per_gdp_growth_prct", "growth", ("co2_per_gdp",), PERCENT),
    Formula(
        "cumulative_co2_per_capita",
        "ratio",
        ("cumulative_co2", "population"),
        TONNES_PER_MEGATONNE,
    ),
    Formula("share_global_co2_change", "change", ("share_global_co2",)),
)


def resolve_dependencies(
    names: Iterable[str], registry: Mapping[str, Formula]
) -> dict[str, Formula]:
    """Return the registry's formulas for the named columns and their transitive dependencies."""
    resolved, pending = {}, sorted(names)
    while pending:
        if (name := pending.pop()) in registry and name not in resolved:
            resolved[name] = registry[name]
            pending += registry[name].operands
    return resolved


def sort_into_layers(graph: Mapping[str, Formula]) -> list[list[Formula]]:
    """Topologically sort formulas into the fewest layers. Raise ValueError on a cycle.

    Each formula is scheduled as late as possible, so all without dependents share the last layer.
    """
    reverse_sorter = TopologicalSorter(dict.fromkeys(graph, ()))
    for formula in graph.values():
        for operand in filter(graph.get, formula.operands):
            reverse_sorter.add(operand, formula.name)
    reverse_sorter.prepare()
    layers = []
    while names := reverse_sorter.get_ready():
        layers.append([graph[name] for name in sorted(names)])
        reverse_sorter.done(*names)
    return layers[::-1]


def load_formulas(df: DataFrame) -> list[Formula]:
    """Load formulas from a table with `column_name`, `operation`, `operands` and `factor`."""
    rows = df.take(_MAX_FORMULAS + 1)
    if len(rows) > _MAX_FORMULAS:
        raise ValueError(
            f"One table cannot hold more than {_MAX_FORMULAS} derived columns"
        )
    return sorted(
        Formula(row.column_name, row.operation, tuple(row.operands), row.factor)
        for row in rows
    )
