"""Validate model estimates and sketches against exact results and held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows_equal, collect_rows, sample_dir, read_table_rows
from yearweave.plans.analysis import jobs
from yearweave.plans.feed.jobs import approx_feed_coverage, approx_value_quantiles
from yearweave.schema import FUEL_COLUMNS


def read_leaf_panel(data_dir: str, *positive_columns: str) -> pd.DataFrame:
    """Return the panel rows of leaf entities where the given columns are finite and positive."""
    panel, entities = (
        pd.read_parquet(f"{data_dir}/{t}.parquet") for t in ("panel", "entities")
    )
    values = panel[list(positive_columns)].astype(float)
    is_leaf = panel["country"].isin(entities.query("kind == 'leaf'")["country"])
    return panel[is_leaf & (np.isfinite(values) & (values > 0)).all(axis=1)]


def make_leaf_entities(panel: list[dict]) -> list[dict]:
    return [
        {"country": name, "kind": "leaf"} for name in {row["country"] for row in panel}
    ]


def finite_observations(data_dir: str) -> list[dict]:
    rows = read_table_rows(data_dir, "observations")
    return [
        row for row in rows if row["value"] is not None and math.isfinite(row["value"])
    ]


def test_approx_quantile_rank_error_is_within_one_thousandth(spark, data_dir):
    groups = defaultdict(dict)
    for row in finite_observations(data_dir):
        if row["unit"] is not None:
            groups[row["provider"], row["measure"], row["unit"]][row["obs_id"]] = row[
                "value"
            ]
    profiles = collect_rows(approx_value_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in profiles) == sorted(groups)
    for *group_key, count, min_value, p01, p50, p99, max_value in profiles:
        values = sorted(groups[tuple(group_key)].values())
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, value in ((0.01, p01), (0.5, p50), (0.99, p99)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_coverage_estimates_are_within_five_percent(spark, data_dir):
    cells_by_scope = defaultdict(list)
    for row in finite_observations(data_dir):
        if None not in (cell := (row["entity"], row["year"], row["measure"])):
            cells_by_scope["version", row["provider"], row["version"]].append(cell)
            cells_by_scope["provider", row["provider"], ""].append(cell)
            cells_by_scope["all", "", ""].append(cell)
    estimates = collect_rows(approx_feed_coverage(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(cells_by_scope)
    for *scope, row_count, entity_count, cell_count in estimates:
        observed_cells = cells_by_scope[tuple(scope)]
        assert row_count == len(observed_cells)
        assert entity_count == pytest.approx(
            len({cell[0] for cell in observed_cells}), rel=0.05
        )
        assert cell_count == pytest.approx(len(set(observed_cells)), rel=0.05)


def test_elasticity_matches_dummy_variable_regression(spark, data_dir):
    expected = []
    for measure in (
        "co2",
        "consumption_co2",
        "total_ghg",
        "primary_energy_consumption",
    ):
        rows = read_leaf_panel(data_dir, measure, "gdp", "population")
        dummies = [
            pd.get_dummies(rows[key], dtype=float) for key in ("country", "year")
        ]
        design_matrix = np.column_stack(
            [np.log(rows["gdp"] / rows["population"]), *dummies]
        )
        slope = np.linalg.lstsq(
            design_matrix, np.log(rows[measure] / rows["population"])
        )[0][0]
        expected.append(
            (measure, len(rows), *(d.shape[1] for d in dummies), float(slope))
        )
    assert_rows_equal(jobs.income_elasticity(spark, data_dir), expected)


@pytest.mark.parametrize(
    "income",
    [
        lambda country, year: 3.3 * country * 1.07**year,
        lambda country, year: 0.1 * country,
    ],
    ids=["explained by country and year", "constant per country"],
)
def test_elasticity_is_null_when_income_is_collinear_with_fixed_effects(
    spark, tables, income
):
    panel = [
        dict(
            country=f"C{c}",
            year=y,
            population=7 * y,
            gdp=7 * y * income(c, y),
            co2=c + y,
        )
        for c in range(1, 6)
        for y in range(c, c + 7)
    ]
    result_df = jobs.income_elasticity(
        spark, tables(panel=panel, entities=make_leaf_entities(panel))
    )
    assert_rows_equal(
        result_df.drop("measure"), [(35, 5, 11, None)] + [(0, 0, 0, None)] * 3
    )


def test_similar_countries_match_exact_five_nearest_neighbours(spark):
    data_dir = sample_dir("sf0.1")
    rows = read_leaf_panel(data_dir, "co2", "population")
    rows = rows.assign(level=np.log(rows["co2"] * 1e6 / rows["population"]))
    vectors = (
        rows.pivot(index="country", columns="year", values="level")
        .iloc[:, -10:]
        .dropna()
    )
    expected = []
    for country, vector in vectors.iterrows():
        distances = np.sqrt(
            ((vectors.drop(country) - vector) ** 2).sum(axis=1)
        ).nsmallest(5)
        expected += [
            (country, rank, *peer) for rank, peer in enumerate(distances.items(), 1)
        ]
    assert_rows_equal(jobs.similar_countries(spark, data_dir), expected)


def test_fuel_clusters_converge_with_low_inertia(spark):
    data_dir = sample_dir("sf0.01")
    fuels = (
        read_leaf_panel(data_dir)
        .set_index(["country", "year"])[list(FUEL_COLUMNS)]
        .fillna(0)
    )
    fuels = fuels[(fuels >= 0).all(axis=1) & (fuels.sum(axis=1) > 0)]
    result_df = jobs.cluster_fuel_mix(spark, data_dir)
    expected = [(*key, (row / row.sum()).tolist()) for key, row in fuels.iterrows()]
    assert_rows_equal(result_df.drop("cluster"), expected)

    shares, clusters = map(
        np.array, zip(*collect_rows(result_df.select("shares", "cluster")))
    )
    centroids = np.array(
        [shares[clusters == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_clusters = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.99
    assert ((shares - centroids[clusters]) ** 2).sum() <= 0.3 * shares.var(
        axis=0
    ).sum() * len(shares)


@pytest.mark.parametrize("mixes", [1, 3, 5])
def test_few_distinct_mixes_each_get_a_cluster(spark, tables, mixes):
    oil_values = [0.3, 100.0, 1.0, 0.301, 0.30001][:mixes] + [0.3] * 300
    panel = [
        {"country": "A", "year": y, "coal_co2": 1, "oil_co2": o}
        for y, o in enumerate(oil_values)
    ]
    result_df = jobs.cluster_fuel_mix(
        spark, tables(panel=panel, entities=make_leaf_entities(panel))
    )
    assert_rows_equal(
        result_df.select("shares", "cluster").distinct().drop("shares"),
        zip(range(mixes)),
    )


def test_consumption_estimates_beat_production_baseline_on_held_out_years(
    spark, tables
):
    data_dir = sample_dir("sf0.01")
    result_df = jobs.estimate_consumption_co2(spark, data_dir)
    valid_rows = read_leaf_panel(data_dir, "co2", "gdp", "population")
    rows = valid_rows.merge(
        result_df.toPandas(), "outer", ["country", "year"], validate="1:1"
    )
    assert len(rows) == len(valid_rows)
    assert (np.isfinite(rows["estimate"]) & (rows["estimate"] > 0)).all()

    test_rows = rows[rows["split"] == "test"]
    assert test_rows.index.equals(
        rows.query("year >= 2018 and consumption_co2 > 0").index
    )
    errors = (
        np.log(test_rows[["estimate", "co2"]].div(test_rows["consumption_co2"], axis=0))
        .abs()
        .median()
    )
    assert errors["estimate"] <= 0.6 * errors["co2"]

    relabelled_rows = [
        row | {"consumption_co2": 1.0} if row["year"] >= 2018 else row
        for row in read_table_rows(data_dir, "panel")
    ]
    relabelled_dir = tables(
        panel=relabelled_rows, entities=read_table_rows(data_dir, "entities")
    )
    relabelled_result_df = jobs.estimate_consumption_co2(spark, relabelled_dir)
    assert_rows_equal(
        relabelled_result_df.drop("split"), collect_rows(result_df.drop("split"))
    )


@pytest.mark.parametrize(("year", "estimate"), [(2018, 2.0), (2017, 3.0)])
def test_consumption_is_estimated_with_zero_or_one_training_rows(
    spark, tables, year, estimate
):
    row = {
        "country": "A",
        "year": year,
        "co2": 2,
        "gdp": 5,
        "population": 1,
        "consumption_co2": 3,
    }
    result_df = jobs.estimate_consumption_co2(
        spark, tables(panel=[row], entities=make_leaf_entities([row]))
    )
    assert_rows_equal(result_df.select("estimate"), [(estimate,)])
