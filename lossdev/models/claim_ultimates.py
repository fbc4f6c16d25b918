"""Predict the ultimate cost of open claims.

The model predicts a log-scale correction to the incurred amount (the claim handlers' estimate). Claims are assigned
to folds by a hash of their id, and each fold is scored by a model trained on the others. These out-of-fold predictions
prevent target leakage, so the measured error is representative of unseen claims.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.models import linear
from lossdev.operators.claims import incurred
from lossdev.operators.skew import skew_aware_join
from lossdev.session import run_concurrently
from lossdev.sources.scratch import temporary_copy
from lossdev.vocabulary import GROUP_KEY, OPEN

NUM_FOLDS = 5
REG_PARAM = 0.001

# Upper bound on log-scale predictions. Its exponential exceeds any amount that the tables can store.
MAX_LOG_PREDICTION = 60.0


def open_claims(claims: DataFrame) -> DataFrame:
    """Return the open claims with ``incurred``, ``fold`` and the mean log incurred amount of their group.

    Args:
        claims: One row per claim with its totals and age. Scanned twice.
    """
    with_incurred = claims.withColumn("incurred", incurred())
    mean_log_size = F.avg(linear.decimal_log(F.col("incurred"))).cast("double")
    group_means = with_incurred.groupBy(*GROUP_KEY).agg(
        F.coalesce(mean_log_size, F.lit(0.0)).alias("group_log_size")
    )
    open_claims = skew_aware_join(
        with_incurred.filter(F.col("status") == OPEN), group_means, GROUP_KEY
    )
    return open_claims.withColumn(
        "fold", F.pmod(F.xxhash64("claim_id"), F.lit(NUM_FOLDS))
    )


def with_outcomes(claims: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Left-join the ``true_ultimate`` label, which is null where unknown. No other outcome columns are added."""
    return claims.join(outcomes.select("claim_id", "true_ultimate"), "claim_id", "left")


def cross_fit(labelled: DataFrame) -> list[linear.LinearModel]:
    """Fit one model per fold on the other folds. A model with no training data applies no correction to incurred.

    The few claims that close without payment are excluded: on a log scale they would bias all predictions downwards.
    """
    correction = _log_money("true_ultimate") - _log_money("incurred")
    examples = linear.to_training_examples(
        labelled.filter(F.col("true_ultimate") > 0),
        _build_features(),
        correction,
        "fold",
    )

    def fit_excluding_fold(df: DataFrame, fold: int) -> linear.LinearModel:
        training = df.filter(F.col("fold") != fold)
        return (
            linear.LinearModel()
            if training.isEmpty()
            else linear.fit(training, "gaussian", REG_PARAM)
        )

    with temporary_copy(examples.sparkSession, examples) as persisted:
        return run_concurrently(
            examples.sparkSession,
            [partial(fit_excluding_fold, persisted, fold) for fold in range(NUM_FOLDS)],
        )


def with_prediction(
    claims: DataFrame, models: Sequence[linear.LinearModel]
) -> DataFrame:
    """Add ``predicted_ultimate``, floored at the cumulative paid amount."""
    features = _build_features()
    correction = F.coalesce(
        *[
            F.when(F.col("fold") == fold, model.apply(features))
            for fold, model in enumerate(models)
        ]
    )
    prediction = F.expm1(
        F.least(_log_money("incurred") + correction, F.lit(MAX_LOG_PREDICTION))
    )
    return claims.withColumn(
        "predicted_ultimate",
        F.greatest(prediction, F.col("cumulative_paid").cast("double")),
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and the incurred baseline on labelled claims."""

    def mean_abs_log_error(estimate_col: str) -> Column:
        return F.avg(F.abs(_log_money(estimate_col) - _log_money("true_ultimate")))

    return predictions.filter(F.col("true_ultimate").isNotNull()).agg(
        F.count("*").alias("labelled_claims"),
        mean_abs_log_error("predicted_ultimate").alias("model_error"),
        mean_abs_log_error("incurred").alias("incurred_error"),
    )


def _build_features() -> list[Column]:
    """Cross the base features with four claim segments: with or without payments, with or without a case reserve."""
    base_features = [
        F.lit(1.0),
        *map(_log_money, ["incurred", "cumulative_paid", "latest_case_reserve"]),
        F.log1p("payment_count"),
        F.log1p(F.greatest("dev_age_months_at_valuation", F.lit(0))),
        F.col("group_log_size"),
    ]
    is_paid = F.col("cumulative_paid") > 0
    is_reserved = F.col("latest_case_reserve") > 0
    segments = [
        is_paid & is_reserved,
        is_paid & ~is_reserved,
        ~is_paid & is_reserved,
        ~is_paid & ~is_reserved,
    ]
    return [
        segment.cast("double") * feature
        for segment in segments
        for feature in base_features
    ]


def _log_money(name: str) -> Column:
    return F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
