"""Tests for the values, query plans and units of formulas that depend on other formulas."""

import re

import pytest

from tests.support import assert_rows_equal, physical_plan
from yearweave.operators.formulas import Formula
from yearweave.operators.indicators import derive_indicators
from yearweave.workspace import create_literal_df

_ = None

# Tonnes per person are 2, 3, 6, 8 for A; 2, 1, 2 for B; and 2, 1.5, 3, 8 for the world.
PANEL = [
    ("A", 2000, 2.0, 10**6),
    ("A", 2001, 3.0, 10**6),
    ("A", 2002, 6.0, 10**6),
    ("A", 2004, 8.0, 10**6),
    ("B", 2000, 6.0, 3 * 10**6),
    ("B", 2001, 3.0, 3 * 10**6),
    ("B", 2002, 6.0, 3 * 10**6),
]

EXPECTED_NESTED_VALUES = {
    Formula("pace", "growth", ("co2_per_capita",), 100): [_, 50, 100, _, _, -50, 100],
    Formula("spurt", "change", ("pace",)): [_, _, 50, _, _, _, 150],
    Formula("paces", "cumulative", ("pace",)): [_, 50, 150, _, _, -50, 50],
    Formula("level", "share", ("co2_per_capita",)): [1, 2, 2, 1, 1, 2 / 3, 2 / 3],
    Formula("drift", "change", ("level",)): [_, 1, 0, _, _, -1 / 3, 0],
    # The world's growth rate ("pace") is -25 in 2001 and 100 in 2002.
    Formula("lead", "share", ("pace",)): [_, -2, 1, _, _, 2, 1],
    Formula("own_level", "share", ("level",)): [1, 2, 2, 1, 1, 2 / 3, 2 / 3],
    Formula("gap", "difference", ("level", "lead")): [_, 4, 1, _, _, -4 / 3, -1 / 3],
    Formula("debt", "share", ("cumulative_co2",), 26): [
        *(6.5, 65 / 7, 11, 247 / 17),
        *(19.5, 117 / 7, 15),
    ],
}

STORED_UNITS = {
    "co2": "Mt",
    "energy": "TWh",
    "people": "people",
    "odd": "mt",
    "void": None,
}

# A formula with the same name takes precedence over a stored unit.
STORED_UNITS["total"] = "°C"

# Maps each formula to its unit, its status and the factor that would yield a published unit.
EXPECTED_UNITS = {
    Formula("total", "sum", ("energy", "energy")): ("terawatt-hours", "ok", 1),
    Formula("stock", "cumulative", ("total",)): ("terawatt-hours", "ok", 1),
    Formula("each", "ratio", ("co2", "people"), 1e6): ("tonnes per person", "ok", 1e6),
    Formula("slipped", "ratio", ("co2", "people"), 1e3): (_, "unnamed", 1e6),
    Formula("mended", "change", ("slipped",), 1e3): ("tonnes per person", "ok", 1e3),
    Formula("back", "ratio", ("co2", "each"), 1e6): ("persons", "ok", 1e6),
    Formula("part", "ratio", ("total", "stock"), 100): ("%", "ok", 100),
    Formula("plain", "growth", ("co2",)): (_, "unnamed", 100),
    Formula("upside_down", "ratio", ("people", "co2")): (_, "unnamed", _),
    Formula("mixed", "sum", ("co2", "energy")): (_, "unlike_units", _),
    Formula("scales", "difference", ("each", "slipped")): (_, "unlike_units", _),
    Formula("after_mixed", "share", ("mixed",), 100): (_, "unknown_input", _),
    Formula("misspelled", "sum", ("co2", "odd")): (_, "unknown_input", _),
    Formula("unitless", "ratio", ("void", "absent")): (_, "unknown_input", _),
    Formula("ping", "sum", ("co2", "pong")): (_, "unknown_input", _),
    Formula("pong", "change", ("ping",)): (_, "unknown_input", _),
    Formula("after_loop", "growth", ("pong",), 100): (_, "unknown_input", _),
}


@pytest.fixture
def panel(spark):
    return create_literal_df(
        spark, PANEL, "country string, year int, co2 double, population long"
    )


@pytest.fixture
def with_units(tables):
    fields = "column_name", "operation", "operands", "factor"
    panel_meta = [
        {"dataset": "panel", "column_name": n, "unit": u}
        for n, u in STORED_UNITS.items()
    ]
    return tables(
        formulas=[dict(zip(fields, formula)) for formula in EXPECTED_UNITS],
        column_meta=[
            *panel_meta,
            {"dataset": "other", "column_name": "absent", "unit": "Mt"},
        ],
    )


def to_floats(*values) -> list[float | None]:
    return [value and float(value) for value in values]


def test_nested_formulas_match_hand_computed_values(panel):
    expected = [
        (*row, *to_floats(*values))
        for row, *values in zip(PANEL, *EXPECTED_NESTED_VALUES.values())
    ]
    assert_rows_equal(
        derive_indicators(panel, list(EXPECTED_NESTED_VALUES), panel), expected
    )


def test_all_layers_share_one_shuffle_by_country(panel):
    plan = physical_plan(derive_indicators(panel, list(EXPECTED_NESTED_VALUES), panel))
    assert len(re.findall(r"Window \[.*\], \[country#\d+\]", plan)) > 1
    assert plan.count("Exchange hashpartitioning(country") == 1


def test_rejects_circular_dependencies(panel):
    cyclic_formulas = [
        Formula("ping", "sum", ("co2", "pong")),
        Formula("pong", "share", ("ping",)),
    ]
    with pytest.raises(ValueError, match="cycle"):
        derive_indicators(panel, cyclic_formulas, panel)
