"""Detect misplaced decimal points with a classifier trained on audited payments.

Claim sizes vary so much that a payment ten times too large is rarely an outlier in its rating group, but it is one
within its own claim. Every signal is therefore a log ratio of amounts on the same claim, and a logistic regression
fits a piecewise linear function of each.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import clip_lower, clip_upper
from lossdev.models import linear
from lossdev.operators.claims import latest_estimate
from lossdev.operators.ledger import MOVEMENT_COLUMNS, is_payment
from lossdev.operators.outliers import (
    CLAIM_DAY_KEY,
    KEYING_ERROR,
    aggregate_by_claim_day,
    full_claim_window,
)
from lossdev.operators.relational import union_all
from lossdev.operators.skew import (
    MAY_MATCH,
    Crowding,
    skew_aware_join,
    flag_candidate_matches,
)
from lossdev.sources.scratch import materialise, temporary_copy
from lossdev.vocabulary import CLAIM_KEY

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
SIGNALS = [
    "vs_other_payments",
    "vs_prior_reserve",
    "reserve_move",
    "vs_even_share",
    "incurred_vs_peak",
]

# Signals are clipped to +/-SIGNAL_LIMIT. Their hinge features have knots at zero and +/-HINGE_KNOT.
SIGNAL_LIMIT = 5.0
HINGE_KNOT = 1.0

# The number of other payments on a claim at which they get the same weight as its case reserves.
HALF_CREDIBILITY_PAYMENTS = 10
REG_PARAM = 0.01


def compute_payment_signals(
    transactions: DataFrame, claim_skew: Crowding | None = None
) -> DataFrame:
    """Return each valid payment with its ``SIGNALS``. A signal is null if the claim lacks the required inputs.

    Statistics for non-skewed claims use window functions over their rows within a single task. Skewed claims are
    pre-aggregated by day, so the number of days bounds the window size. ``transactions`` is scanned once per path.

    Args:
        claim_skew: The skew profile used to partition ``transactions``. If omitted, skew is measured and the input
            is repartitioned here.
    """
    if claim_skew is None:
        claim_skew = Crowding.measure(transactions, CLAIM_KEY)
        transactions = claim_skew.deal(transactions, ["transaction_id"])
    payments = _claim_stats_by_window(
        transactions.filter(~claim_skew.is_crowded()), claim_skew.place
    )
    if claim_skew.lanes:
        skewed = materialise(
            transactions.filter(claim_skew.is_crowded()).select(*MOVEMENT_COLUMNS)
        )
        payments = union_all([payments, _claim_stats_by_daily_join(skewed)])
    amount = F.col("amount")
    log_amount = F.log(amount)
    other_payment_count = F.col("other_payments")
    return payments.select(
        "transaction_id",
        "claim_id",
        amount,
        other_payment_count,
        (
            log_amount
            - F.try_divide(F.col("all_logs") - log_amount, other_payment_count)
        ).alias("vs_other_payments"),
        (log_amount - F.col("log_prior")).alias("vs_prior_reserve"),
        (F.col("log_after") - F.col("log_prior")).alias("reserve_move"),
        (log_amount + F.log1p(other_payment_count) - F.col("log_peak")).alias(
            "vs_even_share"
        ),
        (F.col("log_incurred") - F.col("log_peak")).alias("incurred_vs_peak"),
    )


def with_labels(payments: DataFrame, audits: DataFrame, test_from: date) -> DataFrame:
    """Add ``is_error`` and ``data_split``. Audits on or after ``test_from`` are held out to simulate future data.

    Only payments that may match an audit are shuffled for the join, at the cost of scanning ``payments`` twice.
    """
    audit_date = F.col("audited_on")
    split = (
        F.when(audit_date < test_from, TRAIN)
        .when(audit_date.isNotNull(), TEST)
        .otherwise(UNLABELLED)
    )
    labels = audits.select(
        "transaction_id",
        audit_date,
        (F.col("issue_type") == KEYING_ERROR).alias("is_error"),
    )
    flagged = flag_candidate_matches(payments, labels, ["transaction_id"])
    joined_candidates = materialise(
        flagged.filter(MAY_MATCH).join(labels, "transaction_id", "left")
    )
    labelled = union_all([joined_candidates, flagged.filter(~F.col(MAY_MATCH))])
    return labelled.withColumn("data_split", split).drop("audited_on", MAY_MATCH)


def fit(labelled: DataFrame) -> linear.LinearModel:
    """Fit the classifier on the training split. Return a constant model unless both classes are present."""
    examples = linear.to_training_examples(
        labelled.filter(F.col("data_split") == TRAIN),
        _build_features(),
        F.col("is_error"),
    )
    with temporary_copy(examples.sparkSession, examples) as training:
        return (
            _fit_non_constant_features(training)
            if _has_both_classes(training)
            else linear.LinearModel()
        )


def with_score(payments: DataFrame, model: linear.LinearModel) -> DataFrame:
    """Add ``error_score``, a ranking score from 0 to 1.

    It is not a calibrated probability, because errors are over-represented in the audits.
    """
    return payments.withColumn(
        "error_score", 1 / (1 + F.exp(-model.apply(_build_features())))
    )


def evaluate_holdout_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the test split."""
    test = scored.filter(F.col("data_split") == TEST).withColumn(
        "label", F.col("is_error").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="error_score", numBins=0)
    auc = evaluator.evaluate(test) if _has_both_classes(test) else None
    return test.agg(
        F.count_if("is_error").alias("errors"),
        F.count_if(~F.col("is_error")).alias("sound_payments"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def _fit_non_constant_features(training: DataFrame) -> linear.LinearModel:
    """Fit on non-constant features only. A constant feature forces a fallback solver that is sensitive to row order."""
    feature_values = training.select(F.posexplode("features").alias("place", "value"))
    feature_stats = (
        feature_values.groupBy("place").agg(F.min("value") < F.max("value")).collect()
    )
    selected_indices = sorted(index for index, varies in feature_stats if varies) or [0]
    selected_features = F.array(
        *[F.col("features")[index] for index in selected_indices]
    )
    model = linear.fit(
        training.withColumn("features", selected_features), "binomial", REG_PARAM
    )
    weights = dict(zip(selected_indices, model.weights))
    return linear.LinearModel(
        model.intercept,
        [weights.get(index, 0.0) for index in range(len(feature_stats))],
    )


def _claim_stats_by_window(
    transactions: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Return payments with their :func:`_claim_stat_columns`, for claims that are each in a single partition.

    All windows share one sort.
    """
    claim_window = Window.partitionBy(*partition_cols)
    day_window = Window.partitionBy(*partition_cols, "day_no")
    prior_days_window = claim_window.orderBy("day_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    paid = F.when(is_payment(), F.col("amount"))
    return (
        transactions.withColumn("day_no", F.unix_date("transaction_date").cast("long"))
        .withColumns(
            {
                "day_paid": F.sum(paid).over(day_window),
                "day_estimate": latest_estimate().over(day_window),
            }
        )
        .withColumn(
            "prior_estimate",
            F.last("day_estimate", ignorenulls=True).over(prior_days_window),
        )
        .select(
            *MOVEMENT_COLUMNS,
            *_claim_stat_columns(
                claim_window, paid, linear.decimal_log(paid), is_payment().cast("long")
            )
        )
        .filter(is_payment())
    )


def _claim_stats_by_daily_join(transactions: DataFrame) -> DataFrame:
    """Return payments with their claim statistics by joining to daily aggregates. Scales to claims of any size."""
    daily_log_sum = F.sum(
        F.when(is_payment(), linear.decimal_log(F.col("amount")))
    ).alias("day_logs")
    stat_cols = _claim_stat_columns(
        full_claim_window(), F.col("day_paid"), F.col("day_logs"), F.col("day_payments")
    )
    daily_stats = (
        aggregate_by_claim_day(transactions, daily_log_sum)
        .select(*CLAIM_DAY_KEY, "day_payments", *stat_cols)
        .filter(F.col("day_payments") > 0)
    )
    return skew_aware_join(
        transactions.filter(is_payment()), daily_stats, CLAIM_DAY_KEY
    )


def _claim_stat_columns(
    claim_window: WindowSpec, paid: Column, log_sum: Column, payment_count: Column
) -> list[Column]:
    """Build the claim statistics that a payment is compared with.

    ``paid``, ``log_sum`` and ``payment_count`` are each row's contribution to its claim's totals.
    """
    day_estimate = F.col("day_estimate.amount")
    return [
        F.log("prior_estimate.amount").alias("log_prior"),
        F.log(F.col("day_paid") + day_estimate).alias("log_after"),
        F.log(F.max(day_estimate).over(claim_window)).alias("log_peak"),
        F.log(
            F.sum(paid).over(claim_window)
            + F.max("day_estimate").over(claim_window)["amount"]
        ).alias("log_incurred"),
        F.sum(log_sum).over(claim_window).cast("double").alias("all_logs"),
        (F.sum(payment_count).over(claim_window) - 1).alias("other_payments"),
    ]


def _build_features() -> list[Column]:
    """Build hinge features from the signals, credibility-weighted by the number of other payments on the claim.

    Shifting the decimal point to the right leaves a trailing zero, so such amounts get their own interaction terms.
    """
    other_payment_count = F.col("other_payments")
    credibility = other_payment_count / (
        other_payment_count + HALF_CREDIBILITY_PAYMENTS
    )
    credibility_complement = 1 - credibility
    signal_features = {name: _hinge_features(F.col(name)) for name in SIGNALS}
    base_features = [
        credibility,
        *[credibility * feature for feature in signal_features["vs_other_payments"]],
        *[
            credibility_complement * feature
            for name in SIGNALS
            for feature in signal_features[name]
        ],
    ]
    ends_in_zero = (F.round("amount", 1) == F.col("amount")).cast("double")
    return [
        *base_features,
        ends_in_zero,
        *[ends_in_zero * feature for feature in base_features],
    ]


def _hinge_features(signal: Column) -> list[Column]:
    """Return a missing-value indicator and the hinge terms of the clipped signal."""
    clipped = clip_upper(clip_lower(signal, -SIGNAL_LIMIT), SIGNAL_LIMIT)
    hinges = [
        F.greatest(distance, F.lit(0.0))
        for distance in (clipped, -clipped, clipped - HINGE_KNOT, -clipped - HINGE_KNOT)
    ]
    return [signal.isNull().cast("double"), *hinges]


def _has_both_classes(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])
