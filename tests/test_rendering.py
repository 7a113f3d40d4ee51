"""Tests for CSV serialization and number formatting in published files."""

from random import Random

from pyspark.sql import functions as F

from tests.support import collect_rows
from yearweave.functions.numbers import format_fixed
from yearweave.plans.release import changes
from yearweave.workspace import create_literal_df


def test_quoting_regex_runs_only_on_string_columns(spark):
    schema = "country string, year int, iso_code string, population long, gdp double"
    panel = create_literal_df(spark, [('A, "B"', 1, None, None, 2.5)], schema)
    csv_df = changes._serialize_by_country(panel, panel.columns).select("data_csv")
    assert csv_df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    assert collect_rows(csv_df) == [('"A, ""B""",1,,,2.500\n',)]


def test_format_fixed_rounds_near_ties_exactly_across_magnitudes(spark):
    rng = Random(0)
    midpoints = [
        (rng.randrange(10**n) + 0.5) / 1000 for n in range(19) for _ in range(100)
    ]
    values = [
        midpoint * (1 + step * 2**-52)
        for midpoint in midpoints
        for step in (-2, -1, 0, 1, 2)
    ]
    df = create_literal_df(spark, zip(values), "value double")
    assert collect_rows(df.select(format_fixed(F.col("value")))) == [
        (f"{v:.3f}",) for v in values
    ]
