"""Queries that train supervised models. Their results are advisory and are not used to calculate reserves."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lossdev.book import Book
from lossdev.jobs.quality import record_metrics
from lossdev.models import claim_ultimates, keying_errors
from lossdev.operators import claims
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import label_source
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store
from lossdev.vocabulary import GROUP_KEY


def keying_error_model(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    test_from: date = date(2025, 1, 1),
    store_root: str | None = None,
) -> DataFrame:
    """Score each valid payment for a misplaced decimal point, using a model trained on audits before ``test_from``.

    The holdout AUC on the later audits is logged and written to the store.
    """
    features = materialise(
        keying_errors.compute_payment_signals(
            *Book.open(spark, folder, settings).dealt_valid()
        )
    )
    labelled = keying_errors.with_labels(
        features, label_source(spark, folder)("payment_audits"), test_from
    )
    scored = keying_errors.with_score(labelled, keying_errors.fit(labelled))
    record_metrics(
        Store.at(spark, store_root),
        "keying_error_quality",
        keying_errors.evaluate_holdout_auc(scored),
    )
    return scored.select(
        "transaction_id", "claim_id", "amount", "data_split", "is_error", "error_score"
    )


def claim_ultimate_model(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Predict each open claim's ultimate cost and return it with the paid and incurred amounts.

    The errors of the predicted and incurred amounts on claims with known outcomes are logged and written to the store.
    """
    book = Book.open(spark, folder, settings)
    headers = claims.with_age(book.claims, settings).select(
        "claim_id", *GROUP_KEY, "status", "dev_age_months_at_valuation"
    )
    open_claims = claim_ultimates.open_claims(
        materialise(claims.with_claim_totals(headers, book.valid))
    )
    labelled = materialise(
        claim_ultimates.with_outcomes(
            open_claims, label_source(spark, folder)("claim_outcomes")
        )
    )
    predictions = claim_ultimates.with_prediction(
        labelled, claim_ultimates.cross_fit(labelled)
    )
    errors = claim_ultimates.compute_prediction_errors(predictions)
    record_metrics(Store.at(spark, store_root), "claim_ultimate_errors", errors)
    return predictions.select(
        "claim_id", *GROUP_KEY, "cumulative_paid", "incurred", "predicted_ultimate"
    )
