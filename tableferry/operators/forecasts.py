"""Train on finished imports to predict the duration and failure risk of the remaining ones.

Both models have two parts: a curve over the table's size and type, shared by all databases, and a per-database
offset that is shrunk toward zero for databases with few observed imports. Stage flags are never used as features,
since they would leak the target. Every status row is used for either training or scoring.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.operators.catalog import catalog_tables
from tableferry.operators.commands import first_import_results
from tableferry.operators.ordering import exact_medians
from tableferry.operators.skew import salted_join
from tableferry.schemas import TABLE_KEY
from tableferry.session import checkpoint_to_parquet

# Candidate knots of the piecewise linear curves, in log10 of the row count.
_KNOTS = (3.0, 4.0, 5.0, 6.0)

# The curves are fitted on tables binned by type and by size rounded to one decimal, a few hundred bins at most.
_BIN_DECIMALS = 1
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 50

# Per-database priors, as pseudo-counts of average imports and of expected failures.
_PRIOR_IMPORTS = 0.5
_PRIOR_FAILURES = 4.0

# Additive smoothing for each bin's failure and success counts, so that no rate is exactly 0 or 1.
_RATE_SMOOTHING = 0.05
_RISK_EPSILON = 1e-6


def default_holdout() -> Column:
    """Return the default holdout condition: status rows whose id is a multiple of 5 are scored, not trained on."""
    return F.col("id") % 5 == 0


def predict_seconds(
    imports: DataFrame, status: DataFrame, catalog: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict the import duration in seconds for every table that matches ``is_holdout`` or is not imported yet."""
    actuals = imports.select("id", F.col("seconds_taken").alias("actual_seconds"))
    dataset = checkpoint_to_parquet(
        _build_features(status, catalog).join(actuals, "id", "left")
    )
    is_training = F.isnotnull("actual_seconds") & ~is_holdout
    training = dataset.filter(is_training).withColumn(
        "log_seconds", F.log1p("actual_seconds")
    )

    # Use medians, because hung and instantly failed imports are extreme outliers.
    median_log_seconds = F.percentile_approx("log_seconds", 0.5)
    curve = _fit_curve(training, median_log_seconds, logistic=False)
    residuals = training.withColumn("residual", F.col("log_seconds") - curve)
    offsets = (
        exact_medians(residuals, ["schema_name"], {"median": "residual"})
        .join(training.groupBy("schema_name").count(), "schema_name")
        .select(
            "schema_name",
            (
                F.col("median") * F.col("count") / (F.col("count") + _PRIOR_IMPORTS)
            ).alias("offset"),
        )
    )
    predicted = F.greatest(F.expm1(curve + F.col("offset")), F.lit(0.0))
    return _with_offset(dataset.filter(~is_training), offsets).select(
        *TABLE_KEY, "actual_seconds", predicted.alias("predicted_seconds")
    )


def predict_failure(
    exits: DataFrame, status: DataFrame, catalog: DataFrame, is_holdout: Column
) -> DataFrame:
    """Predict the first import's failure ``risk`` for every table that matches ``is_holdout`` or has no attempt yet."""
    dataset = checkpoint_to_parquet(
        _build_features(status, catalog).join(
            first_import_results(exits), TABLE_KEY, "left"
        )
    )
    is_training = F.isnotnull("failed") & ~is_holdout
    training = dataset.filter(is_training)

    failure_count = F.count_if("failed")
    failure_rate = (failure_count + _RATE_SMOOTHING) / (
        F.count("*") + 2 * _RATE_SMOOTHING
    )
    log_odds = _fit_curve(training, failure_rate, logistic=True)
    observed_to_expected = (failure_count + _PRIOR_FAILURES) / (
        F.sum(_sigmoid(log_odds)) + _PRIOR_FAILURES
    )
    offsets = training.groupBy("schema_name").agg(
        F.log(observed_to_expected).alias("offset")
    )
    risk = _RISK_EPSILON + (1 - 2 * _RISK_EPSILON) * _sigmoid(
        log_odds + F.col("offset")
    )
    return _with_offset(dataset.filter(~is_training), offsets).select(
        *TABLE_KEY, "failed", risk.alias("risk")
    )


def _build_features(status: DataFrame, catalog: DataFrame) -> DataFrame:
    return status.join(catalog_tables(catalog, "table_type"), TABLE_KEY, "left").select(
        "id",
        *TABLE_KEY,
        F.log10(F.greatest("row_count", F.lit(0)) + 1.0).alias("size"),
        F.col("table_type").eqNullSafe("VIEW").cast("double").alias("is_view"),
    )


def _fit_curve(training: DataFrame, label_agg: Column, logistic: bool) -> Column:
    """Fit a piecewise linear curve to a label aggregated per bin; with ``logistic``, the curve gives log odds.

    The ridge penalty makes the solution unique even with very few bins. Only knots within the bins' size range are
    used, and the curve is constant outside that range.
    """
    bins = training.groupBy("is_view", F.round("size", _BIN_DECIMALS)).agg(
        F.avg("size"), label_agg, F.count("*")
    )
    is_view, _, sizes, labels, counts = (
        np.array(sorted(bins.collect()), float).reshape(-1, 5).T
    )
    if not len(sizes):
        return F.lit(0.0)
    min_size = float(sizes.min())
    max_size = float(sizes.max())
    knots = [min_size, *(knot for knot in _KNOTS if min_size < knot < max_size)]
    design = np.column_stack(
        [np.ones(len(sizes)), is_view, np.maximum(sizes[:, None] - knots, 0)]
    )
    coefs = _fit_ridge_regression(design, labels, counts / counts.sum(), logistic)
    capped_size = F.least("size", F.lit(max_size))
    terms = [
        F.lit(1.0),
        F.col("is_view"),
        *(F.greatest(capped_size - knot, F.lit(0.0)) for knot in knots),
    ]
    return sum(term * float(coef) for term, coef in zip(terms, coefs, strict=True))


def _fit_ridge_regression(
    design: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, logistic: bool
) -> np.ndarray:
    """Fit a weighted ridge regression by Newton's method. The first column is the intercept, which is not penalized."""
    penalty = np.diag([0, *[_RIDGE_PENALTY] * (design.shape[1] - 1)])
    coefs = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = 1 / (1 + np.exp(-design @ coefs)) if logistic else design @ coefs
        hessian_weights = (
            sample_weights * fitted * (1 - fitted) if logistic else sample_weights
        )
        gradient = design.T @ (sample_weights * (fitted - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            design.T * hessian_weights @ design + penalty, gradient
        )
    return coefs


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _with_offset(tables: DataFrame, offsets: DataFrame) -> DataFrame:
    return salted_join(tables, offsets, ["schema_name"], ["id"], "left").fillna(
        0.0, ["offset"]
    )
