"""Exact least squares regression with country and year fixed effects.

Demeaning by country removes the country fixed effects (Frisch-Waugh-Lovell). The remaining normal
equations have one unknown per year and are additive over countries, so they are aggregated in
parallel and only a years-by-years system per measure is solved in a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_positive
from yearweave.schema import KEY_COLUMNS
from yearweave.workspace import create_literal_df

# Normal equation terms are indexed by year or by these sentinels, which cannot collide with a year.
_INCOME, _OUTCOME = 2**40, 2**40 + 1

# Income is treated as collinear with the fixed effects if its residual variation is below this
# share of the total, or below the per-row floating-point noise.
_MIN_RESIDUAL_SHARE = 1e-10
_NOISE_PER_ROW = 1e-24


def estimate_income_elasticity(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate the slope of each measure's log per-capita value on log GDP per capita."""

    def log_per_capita(name: str) -> Column:
        return F.log(name) - F.log("population")

    observations_df = (
        panel.where(is_positive("gdp", "population"))
        .unpivot(
            [*KEY_COLUMNS, "gdp", "population"], list(measures), "measure", "value"
        )
        .where(is_positive("value"))
    )
    income = log_per_capita("gdp").alias("income")
    outcome = log_per_capita("value").alias("outcome")
    observation = F.struct("year", income, outcome)
    series_df = observations_df.groupBy("measure", "country").agg(
        F.collect_list(observation).alias("points")
    )
    equations_df = (
        series_df.select("measure", "points.year", "points.income", "points.outcome")
        .mapInPandas(
            _build_normal_equations,
            "measure string, row long, col long, product double, points long, countries long",
        )
        .groupBy("measure", "row", "col")
        .agg(*(F.sum(name).alias(name) for name in ("product", "points", "countries")))
    )
    fitted_df = equations_df.groupBy("measure").applyInPandas(
        _solve_normal_equations,
        "measure string, points long, countries long, years long, elasticity double",
    )
    measures_df = create_literal_df(
        panel.sparkSession, [(name,) for name in measures], "measure string"
    )
    return measures_df.join(fitted_df, "measure", "left").fillna(
        0, ["points", "countries", "years"]
    )


def _build_normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the cross products of year dummies, income and outcome, demeaned by country."""
    for batch in batches:
        for measure, series in batch.groupby("measure"):
            sizes = series["year"].map(len).to_numpy()
            country_index = np.repeat(np.arange(len(sizes)), sizes)
            years, year_index = np.unique(
                np.concatenate(series["year"].tolist()), return_inverse=True
            )
            values = np.column_stack(
                [
                    np.concatenate(series[name].tolist())
                    for name in ("income", "outcome")
                ]
            )
            values -= (
                np.add.reduceat(values, sizes.cumsum() - sizes) / sizes[:, None]
            )[country_index]

            incidence = np.zeros((len(sizes), len(years)))
            incidence[country_index, year_index] = 1
            year_block = (
                np.diag(incidence.sum(axis=0)) - (incidence.T / sizes) @ incidence
            )
            cross_block = np.column_stack(
                [np.bincount(year_index, column) for column in values.T]
            )
            gram = np.block(
                [[year_block, cross_block], [cross_block.T, values.T @ values]]
            )

            terms = np.append(years.astype(np.int64), [_INCOME, _OUTCOME])
            rows, cols = np.triu_indices(len(terms))
            yield pd.DataFrame(
                {
                    "measure": measure,
                    "row": terms[rows],
                    "col": terms[cols],
                    "product": gram[rows, cols],
                    "points": sizes.sum(),
                    "countries": len(sizes),
                }
            )


def _solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
    """Partial out the year fixed effects from one measure's equations and solve for the slope."""
    upper = (
        equations.pivot(index="row", columns="col", values="product")
        .fillna(0)
        .to_numpy()
    )
    gram = upper + np.triu(upper, 1).T
    year_block = gram[:-2, :-2]
    cross_block = gram[:-2, -2:]
    value_block = gram[-2:, -2:]
    residual_gram = (
        value_block
        - cross_block.T
        @ np.linalg.pinv(year_block, rcond=1e-12, hermitian=True)
        @ cross_block
    )
    # Every batch contributes to the income term, so its counts are the overall totals.
    summary = equations.loc[
        [equations["points"].idxmax()], ["measure", "points", "countries"]
    ]
    tolerance = (
        _MIN_RESIDUAL_SHARE * value_block[0, 0]
        + _NOISE_PER_ROW * summary["points"].item()
    )
    slope = (
        residual_gram[0, 1] / residual_gram[0, 0]
        if residual_gram[0, 0] > tolerance
        else np.nan
    )
    return summary.assign(years=len(year_block), elasticity=slope)
