"""Tests for splicing a time series with data from another provider."""

from tests.support import INF, NAN, assert_rows_equal, physical_plan
from yearweave.operators.splicing import splice_series
from yearweave.workspace import create_literal_df

OVERLAP_SCHEMA = "country string, year int, own double, other double"


def test_gaps_are_filled_using_ratio_from_nearest_overlap_year(spark):
    cases = {
        ("A", 1, None, 5.0): (10.0, 2, 2.0),
        ("A", 2, 20.0, 10.0): (20.0, None, None),
        ("A", 4, NAN, 11.0): (22.0, 2, 2.0),
        ("A", 5, None, 12.0): (36.0, 6, 3.0),
        ("A", 6, 30.0, 10.0): (30.0, None, None),
        ("A", 7, 31.0, 0.0): (31.0, None, None),
        ("A", 8, INF, 9.0): (INF, None, None),
        ("A", 9, None, 8.0): (24.0, 6, 3.0),
        ("A", 10, None, NAN): (None, None, None),
        ("B", 1, 4.0, None): (4.0, None, None),
        ("B", 2, None, 7.0): (7.0, None, None),
    }
    spliced = splice_series(
        create_literal_df(spark, cases, OVERLAP_SCHEMA), "own", "other", "energy"
    )
    assert physical_plan(spliced).count("Exchange") == 1
    assert_rows_equal(spliced, [(*row, *expected) for row, expected in cases.items()])


def test_masked_years_are_recovered_from_provider_with_constant_bias(spark):
    truth = {
        (country, year): 100 * 1.03**year + year % 3
        for country in "AB"
        for year in range(30)
    }
    bias = {"A": 0.8, "B": 1.3}
    rows = [
        (
            country,
            year,
            value if 10 <= year < 20 and year != 15 else None,
            value * bias[country],
        )
        for (country, year), value in truth.items()
    ]
    spliced = splice_series(
        create_literal_df(spark, rows, OVERLAP_SCHEMA), "own", "other", "energy"
    )
    assert_rows_equal(
        spliced.select("country", "year", "energy"),
        [(*key, truth[key]) for key in truth],
    )
