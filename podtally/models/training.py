"""Shared model utilities: the holdout split and linear model scoring."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import lit


def is_held_out(hex_digest: Column) -> Column:
    """Flag a deterministic 25% holdout set for evaluation: digests starting with 0, 1, 2 or 3."""
    return hex_digest < "4"


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Column
) -> Column:
    """Return the model's linear predictor on a feature array as a Column, without ML vectors."""
    terms = [
        features[i] * float(weight)
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))
