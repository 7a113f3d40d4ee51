"""Tests for reports and data quality checks, using small inputs with hand-computed results."""

from tests.support import NAN, assert_rows_equal, make_observation
from tests.test_by_hand import make_leaf_entities, table
from yearweave.cli import JOBS

_ = None


def make_series(country: str, *values: float | None) -> list[dict]:
    return table(
        "country year co2", *((country, *point) for point in enumerate(values, start=1))
    )


def test_revision_impact_compares_with_last_edition_containing_key(spark, tables):
    values = {
        "1": {1: 10.0, 2: 10.0},
        "2": {1: 10.005, 3: 1.0},
        "3": {1: 12.005, 2: 6.0, 3: 1.0},
    }
    rows = [
        make_observation(version=v, year=y, value=x)
        for v in values
        for y, x in values[v].items()
    ]
    assert_rows_equal(
        JOBS["revision_impact"](spark, tables(observations=rows)).drop(
            "provider", "measure"
        ),
        [("1", 2, 2, 0, 0, _, _), ("2", 2, 1, 0, 0, _, _), ("3", 3, 0, 2, 1, 1, 3.0)],
    )


def test_latest_values_keeps_zero_and_skips_missing(spark, tables):
    data_dir = tables(
        panel=make_series("A", 4.0, 0.0, NAN, _) + make_series("B", _, _, 7.0)
    )
    expected = [("A", "co2", 2, 0.0, 1, 2), ("B", "co2", 3, 7.0, 0, 1)]
    assert_rows_equal(JOBS["latest_values"](spark, data_dir), expected)


def test_world_totals_sums_only_registered_leaf_entities(spark, tables):
    panel = (
        make_series("A", 5.0, 2.0)
        + make_series("B", -1.0, -2.0)
        + make_series("Stray", 9.0)
    )
    data_dir = tables(
        panel=panel + make_series("World", 6.0, 1.0, 3.0),
        entities=make_leaf_entities("A", "B"),
    )
    assert_rows_equal(
        JOBS["world_totals"](spark, data_dir).drop("measure"),
        [(1, 2, 4.0, 6.0, 1.5), (2, 2, 0.0, 1.0, _), (3, 0, _, 3.0, _)],
    )


def test_nested_group_totals_counts_country_once_per_ancestor(spark, tables):
    regions = ("Bay", "Coast"), ("Coast", "All"), ("All",)
    data_dir = tables(
        panel=make_series("A", 1.0) + make_series("B", 10.0),
        entities=make_leaf_entities("A", "B"),
        country_groups=table("group_name parent_group", *regions),
        memberships=table(
            "group_name country", ("Bay", "A"), ("All", "A"), ("Coast", "B")
        ),
    )
    totals = JOBS["nested_group_totals"](spark, data_dir).select(
        "group_name", "members", "co2"
    )
    assert_rows_equal(totals, [("Bay", 1, 1.0), ("Coast", 2, 11.0), ("All", 2, 11.0)])


def test_deprecated_names_require_case_insensitive_full_match(spark, tables):
    aliases = ("Old Árden", "renamed"), ("OLD ÁRDEN", "renamed"), ("Ardn", "spelling")
    data_dir = tables(
        panel=make_series("BURMA", 1.0, 2.0)
        + make_series("Lunar Macedonia", 1.0)
        + make_series("Burma ", 1.0),
        observations=[
            make_observation(entity=name) for name in ("old árden", "Ardn", _)
        ],
        aliases=table("raw_name reason", *aliases),
    )
    expected = [("panel", "BURMA", 2), ("observations", "old árden", 1)]
    assert_rows_equal(JOBS["check_deprecated_names"](spark, data_dir), expected)


def test_missing_rows_and_missing_values_form_one_gap(spark, tables):
    panel = make_series("A", _, 1.0, NAN, 9.0, _, 0.0, 1.0, _)
    del panel[3]
    assert_rows_equal(
        JOBS["series_gaps"](spark, tables(panel=panel)), [("A", "co2", 3, 5, 3)]
    )


def test_spike_requires_enough_neighbours_and_over_three_times_their_median(
    spark, tables
):
    panel = make_series("A", 2.0, 2.0, 30.0, 4.0, 4.0) + make_series(
        "B", 1.0, 1.0, 3.0, 1.0
    )
    data_dir = tables(panel=panel + make_series("C", 1.0, 0.0, 99.0, 1.0))
    assert_rows_equal(
        JOBS["flag_series_spikes"](spark, data_dir), [("A", 3, 30.0, 4, 3.0, 10.0)]
    )


def test_decoupling_compares_ten_year_emissions_and_gdp_growth(spark, tables):
    end_values = {"A": (20, 5, 15), "B": (20, 20, _), "C": (10, 5, 5), "D": (20, 0, _)}
    rows = [
        row
        for n in end_values
        for row in ((n, 2000, 10.0, 10.0, 10.0), (n, 2010, *end_values[n]))
    ]
    data_dir = tables(panel=table("country year gdp co2 consumption_co2", *rows))
    assert_rows_equal(
        JOBS["decoupling"](spark, data_dir).drop("year"),
        [
            ("A", 2.0, 0.5, 1.5, "absolute", "relative"),
            ("B", 2.0, 2.0, _, "coupled", _),
            ("C", 1.0, 0.5, 0.5, "no_growth", "no_growth"),
        ],
    )


def test_forecast_extrapolates_exponential_growth(spark, tables):
    panel = make_series(
        "A", 999.0, *[_] * 5, 1.0, 2.0, 4.0, 8.0, 16.0, 0.0
    ) + make_series("B", *[1.0] * 4)
    expected = [
        ("A", 11 + horizon, 11, 5, 2.0, 16.0 * 2**horizon) for horizon in range(1, 6)
    ]
    assert_rows_equal(JOBS["forecast_co2_trend"](spark, tables(panel=panel)), expected)
