"""Linear models fitted with Spark ML and applied as native column expressions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fitting merges partial sums in task completion order, so the last digits of the weights are non-deterministic.
# Rounding them makes predictions reproducible across runs.
WEIGHT_DECIMALS = 6

# Convergence tolerance: fitting stops once no weight changes by more than this in an iteration.
TOLERANCE = 1e-3


class LinearModel(NamedTuple):
    """An intercept and one weight per feature. The default model predicts zero."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    def apply(self, features: Sequence[Column]) -> Column:
        """Return the linear predictor, without applying the inverse link function."""
        terms = (
            weight * feature
            for weight, feature in zip(self.weights, features)
            if weight
        )
        return sum(terms, F.lit(self.intercept))


def to_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column, *passthrough_cols: str
) -> DataFrame:
    """Select the ``features`` and ``label`` columns that :func:`fit` expects, plus any ``passthrough_cols``."""
    feature_array = F.array(*features).cast("array<double>")
    return df.select(
        feature_array.alias("features"),
        label.cast("double").alias("label"),
        *passthrough_cols
    )


def fit(training: DataFrame, family: str, reg_param: float) -> LinearModel:
    """Fit an L2-regularised GLM on a non-empty training set. Each iteration transfers one small matrix per task.

    Args:
        family: ``gaussian``, which takes a single iteration, or ``binomial``, which takes about ten.
    """
    vectors = training.select(
        array_to_vector(F.col("features")).alias("features"), "label"
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=reg_param, tol=TOLERANCE
    ).fit(vectors)
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    return LinearModel(round(model.intercept, WEIGHT_DECIMALS), weights)


def decimal_log(amount: Column) -> Column:
    """Return the natural log as a decimal, so that sums are order-independent. Null for non-positive amounts."""
    return F.log(amount).cast("decimal(8,6)")
