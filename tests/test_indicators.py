"""Tests for derived indicator columns, using a panel small enough to verify by hand."""

import pytest

from tests.support import NAN, assert_rows_equal, collect_rows, sample_dir
from yearweave.operators import formulas
from yearweave.operators.formulas import Formula
from yearweave.operators.indicators import derive_indicators
from yearweave.plans.indicators import jobs
from yearweave.schema import LEADING_COLUMNS
from yearweave.sources.tables import read_table
from yearweave.workspace import create_literal_df, materialize

_ = None

EXPECTED = {
    "co2_per_capita": [5, 7.5, 8, 0, 5, _, _, _],
    "co2_per_gdp": [0.25, 0.3, _, 0, 0.5, _, 0.5, _],
    "co2_per_unit_energy": [0.2, 0.25, _, 0, 0.25, _, 0.4, _],
    "co2_including_luc": [12, 14, _, 1, 6, _, 10, _],
    "trade_co2": [2, -3, _, 3, 3, _, 0, _],
    "trade_co2_share": [20, -20, _, _, 60, _, 0, _],
    "co2_growth_abs": [_, 5, _, _, 5, _, _, _],
    "co2_growth_prct": [_, 50, _, _, _, _, _, _],
    "cumulative_co2": [10, 25, 45, 0, 5, _, 15, 10],
    "share_global_co2": [100, 75, 50, 0, 25, _, 25, 25],
    "share_global_cumulative_co2": [100, 83.333, 64.286, 0, 16.667, _, 21.429, 14.286],
}


@pytest.fixture
def panel(spark):
    """Return a panel with a year gap, a missing value, zero divisors and negative land-use CO2."""
    rows = [
        ("Arden", 2000, 2_000_000, 4e10, 10, 2, 12, 50),
        ("Arden", 2001, 2_000_000, 5e10, 15, -1, 12, 60),
        ("Arden", 2003, 2_500_000, _, 20, NAN, _, 0),
        ("Borin", 2000, 1_000_000, 1e10, 0, 1, 3, 10),
        ("Borin", 2001, 1_000_000, 1e10, 5, 1, 8, 20),
        ("Borin", 2002, 1_000_000, _, NAN, _, _, _),
        ("Borin", 2003, 0, 2e10, 10, 0, 10, 25),
        ("Shipping", 2003, _, _, 10, _, _, _),
    ]
    schema = """country string, year int, population long, gdp double, co2 double,
        land_use_change_co2 double, consumption_co2 double, primary_energy_consumption double"""
    return create_literal_df(spark, rows, schema)


def test_indicators_match_hand_computed_values(panel):
    selected_formulas = [formulas.PUBLISHED_FORMULAS[name] for name in EXPECTED]
    derived_df = derive_indicators(panel, selected_formulas, world_rows=panel).orderBy(
        "country", "year"
    )
    actual = derived_df.toArrow().to_pydict()
    for name, values in EXPECTED.items():
        assert actual[name] == pytest.approx(values, abs=5e-4), name


def test_formula_dependencies_resolve_in_any_order(panel):
    nested_formulas = [
        Formula("to_date", "cumulative", ("net",), 0.5),
        Formula("net", "difference", ("double", "co2")),
        Formula("double", "sum", ("co2", "co2"), 2.0),
    ]
    arden_df = derive_indicators(panel.filter("country = 'Arden'"), nested_formulas)
    assert_rows_equal(
        arden_df.select("net", "to_date"), [(30.0, 15.0), (45.0, 37.5), (60.0, 67.5)]
    )


@pytest.mark.parametrize(
    "formula",
    [
        Formula("x", "median", ("co2",)),
        Formula("x", "ratio", ("co2",)),
        Formula("x", "change", ("absent",)),
        Formula("x", "sum", ("x", "co2")),
        Formula("x", "share", ("co2",)),
        Formula("gdp", "change", ("co2",)),
    ],
    ids=["operation", "operand count", "operand", "loop", "no world", "name taken"],
)
def test_rejects_invalid_formula(panel, formula):
    with pytest.raises(ValueError):
        derive_indicators(panel, [formula])


def test_built_in_formulas_match_formulas_table(spark):
    loaded_formulas = formulas.load_formulas(
        read_table(spark, sample_dir("sf0.001"), "formulas")
    )
    assert loaded_formulas == sorted(formulas.PUBLISHED_FORMULAS.values())


def test_full_table_matches_each_indicator_job(spark, data_dir):
    full_df = materialize(jobs.derive_indicators(spark, data_dir))
    assert full_df.columns == [*LEADING_COLUMNS, *sorted(full_df.columns[5:])]
    covered_columns = set(read_table(spark, data_dir, "panel").columns)
    for job in (
        jobs.per_capita_indicators,
        jobs.intensity_indicators,
        jobs.trade_emissions,
        jobs.annual_growth,
        jobs.cumulative_emissions,
        jobs.share_of_global,
        jobs.share_of_global_cumulative,
        jobs.warming_share,
    ):
        job_df = job(spark, data_dir).drop("world_change")
        assert_rows_equal(full_df.select(job_df.columns), collect_rows(job_df))
        covered_columns.update(job_df.columns)
    assert len(covered_columns) == len(full_df.columns) == 79
