"""Linear models fitted by MLlib and returned as plain column expressions."""

import logging
from collections.abc import Sequence
from itertools import compress

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from tallyhaul.workspace import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 50

# A small L2 penalty keeps the fit well defined when features are collinear.
RIDGE = 1e-3

# Floating-point sums over partitions vary between runs, so round to keep predictions reproducible.
COEFFICIENT_DECIMALS = 6


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    weight: Column,
    fallback: Column,
) -> Column:
    """Fit weighted least squares with no intercept. Return `fallback` if `target` never varies."""
    training = _build_training_set(examples, features, col(target), weight)
    (has_variance,) = training.selectExpr("min(label) < max(label)").first()
    if not has_variance:
        return fallback
    return _fit_linear_predictor(
        training, features, family="gaussian", fitIntercept=False
    )


def fit_probability(
    examples: DataFrame, features: Sequence[str], outcome: Column
) -> Column:
    """Fit a logistic regression to a boolean outcome and return the predicted probability.

    Constant features are dropped, as they would make the fit singular. Falls back to the smoothed
    base rate if no features remain or there are fewer than two classes.
    """
    training = _build_training_set(examples, features, outcome, lit(1.0))
    variance_checks = (f"min({name}) < max({name})" for name in features)
    total, positives, *has_variance = training.selectExpr(
        "count(*)", "count_if(label = 1)", *variance_checks
    ).first()
    varying_features = list(compress(features, has_variance))
    if positives in (0, total) or not varying_features:
        return lit((positives + 1) / (total + 2))
    # Platt's label smoothing keeps the coefficients finite under perfect separation.
    smoothed = when(col("label") == 1, (positives + 1) / (positives + 2))
    training = training.withColumn(
        "label", smoothed.otherwise(1 / (total - positives + 2))
    )
    return 1 / (
        1
        + exp(
            -_fit_linear_predictor(
                training, varying_features, family="binomial", tol=1e-4
            )
        )
    )


def _build_training_set(
    examples: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> DataFrame:
    label_and_weight = (label.cast("double").alias("label"), weight.alias("weight"))
    return checkpoint(examples.select(*features, *label_and_weight))


def _fit_linear_predictor(
    training: DataFrame, features: Sequence[str], **options
) -> Column:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(training)
    params = {"weightCol": "weight", "regParam": RIDGE, "maxIter": MAX_ITERATIONS}
    model = GeneralizedLinearRegression(**params, **options).fit(assembled)
    if model.summary.numIterations >= MAX_ITERATIONS:
        log.warning(
            "The fit of %s has not settled; its predictions are rough.",
            ", ".join(features),
        )
    coefficients = (model.intercept, *model.coefficients)
    intercept, *slopes = (
        round(float(value), COEFFICIENT_DECIMALS) for value in coefficients
    )
    return sum(
        (slope * col(name) for slope, name in zip(slopes, features)), lit(intercept)
    )
