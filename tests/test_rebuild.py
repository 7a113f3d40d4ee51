"""Tests for rebuilding a release from provider rows, using input small enough to verify by hand."""

import pytest

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    make_observation,
    sample_dir,
    read_table_rows,
)
from yearweave.operators.groups import filter_leaf_rows
from yearweave.operators.panel_diff import compare_cells
from yearweave.plans.release.jobs import validate_published
from yearweave.schema import LEADING_COLUMNS, MEASURES
from yearweave.sources.tables import read_table
from yearweave.workspace import create_literal_df


@pytest.fixture
def small_world(tables):
    """Return a factory that writes a minimal dataset plus any extra rows.

    The dataset has two countries, a "Fire" entity that rolls up into one of them,
    two computed regions and one reported region.
    """
    base_tables = dict(
        formulas=read_table_rows(sample_dir("sf0.001"), "formulas"),
        observations=[
            make_observation(entity="ARDEN", value=99.0, version="2020"),
            make_observation(
                entity="Arden", value=25 / 3.664, unit="MtC", version="2021"
            ),
            make_observation(entity="Fire", value=5.0),
            make_observation(entity="Borin", value=10.0),
            make_observation(entity="League", value=44.0),
        ],
        aliases=[{"raw_name": "ARDEN", "standard_name": "Arden"}],
        entities=[
            {"country": "Arden", "kind": "leaf", "iso_code": "ARD"},
            {"country": "Borin", "kind": "leaf"},
            {"country": "Fire", "kind": "leaf", "fold_into": "Arden"},
        ],
        denominators=[
            {"country": "Arden", "year": 2000, "population": 3_000_000},
            {"country": "Borin", "year": 2000, "population": 5_000_000},
        ],
        country_groups=[
            {"group_name": "North"},
            {"group_name": "League"},
            {"group_name": "Rest", "base_group": "North", "excluded": ["Arden"]},
        ],
        memberships=[
            {"group_name": group, "country": country}
            for group in ("North", "League")
            for country in ("Arden", "Borin", "Fire")
        ],
        column_meta=[
            {
                "dataset": "panel",
                "column_name": name,
                "origins": [{"attribution": f"{name} desk"}],
            }
            | {"unit": "people" if name == "population" else "Mt"}
            for name in (*LEADING_COLUMNS, *MEASURES)
        ],
    )
    return lambda **extra_rows: tables(
        **{name: base_tables[name] + extra_rows.get(name, []) for name in base_tables}
    )


def test_compare_cells_ignores_differences_below_published_precision(spark):
    pairs = [
        (1.0, 1.0004),
        (1.0, 1.0006),
        (1e6, 1e6 + 1),
        (INF, INF),
        (2.0, NAN),
        (NAN, None),
    ]
    schema = "country string, year int, x double"
    old_df, new_df = (
        create_literal_df(spark, [("A", *cell) for cell in enumerate(values)], schema)
        for values in zip(*pairs)
    )
    diff_df = compare_cells(old_df.filter("year > 0"), new_df, ["x"]).select(
        "year", "change"
    )
    assert_rows_equal(
        diff_df, enumerate(["added", "revised", "unchanged", "unchanged", "removed"])
    )
    assert (
        compare_cells(old_df, new_df, ["x"]).filter("year = 0").first().change
        == "unchanged"
    )
