"""Estimate consumption-based emissions, which only some countries report.

A linear model predicts the log ratio of consumption to production: rich and small economies tend
to import emissions, while coal-burning ones tend to export them. It is fitted with Huber loss using
iteratively reweighted least squares, because the panel contains misplaced-decimal outliers.
"""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_positive, present
from yearweave.schema import KEY_COLUMNS
from yearweave.workspace import materialize

_FIT_ITERATIONS = 3
_RIDGE_PENALTY = 1e-4

# Log-scale residuals above this threshold are penalized linearly rather than quadratically.
_HUBER_DELTA = 0.1

# Maximum absolute log ratio of an estimate to production emissions.
_MAX_LOG_RATIO = 3.0


def estimate_consumption(panel: DataFrame, last_training_year: int = 2017) -> DataFrame:
    """Return an `estimate` and a `split` (`train`, `test` or `unlabelled`) for each usable row."""
    split = (
        F.when(~is_positive("consumption_co2").eqNullSafe(True), "unlabelled")
        .when(F.col("year") <= last_training_year, "train")
        .otherwise("test")
    )
    features_df = panel.filter(is_positive("co2", "gdp", "population")).withColumns(
        {"split": split, "inputs": _build_features()}
    )
    label = F.log("consumption_co2") - F.log("co2")
    log_ratio = _fit_regression(
        features_df.filter(F.col("split") == "train").select(
            "inputs", label.alias("label")
        )
    )
    estimate = F.col("co2") * F.exp(_clip(log_ratio, -_MAX_LOG_RATIO, _MAX_LOG_RATIO))
    finite_estimate = _clip(estimate, sys.float_info.min, sys.float_info.max)
    return features_df.select(*KEY_COLUMNS, "split", finite_estimate.alias("estimate"))


def _build_features() -> Column:
    fuel_shares = [
        _clip(F.zeroifnull(present(fuel)) / F.col("co2"), 0.0, 1.0)
        for fuel in ("coal_co2", "oil_co2", "gas_co2")
    ]
    return F.array(
        F.log("gdp") - F.log("population"), F.log("population"), *fuel_shares
    )


def _fit_regression(train_df: DataFrame) -> Column:
    """Return a fitted expression predicting `label` from `inputs`, or zero if there is no data."""
    train_df = materialize(train_df).withColumn("features", array_to_vector("inputs"))
    prediction, weight = F.lit(0.0), F.lit(1.0)
    if train_df.isEmpty():
        return prediction
    regression = LinearRegression(
        weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    for _ in range(_FIT_ITERATIONS):
        model = regression.fit(train_df.withColumn("weight", weight))
        terms = (
            F.col("inputs")[i] * float(coef)
            for i, coef in enumerate(model.coefficients)
        )
        prediction = sum(terms) + model.intercept
        weight = _HUBER_DELTA / F.greatest(
            F.abs(F.col("label") - prediction), F.lit(_HUBER_DELTA)
        )
    return prediction


def _clip(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
