"""Tests for the ML models, covering held-out accuracy and label leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from lossdev import Book
from lossdev.models import claim_ultimates, keying_errors
from lossdev.plans import learning
from lossdev.sources.layout import QUALITY
from lossdev.sources.scratch import materialise
from tests.support import as_dicts, column_by_key, data_folder, run_duckdb_query


def mean_absolute_log_error(predictions, actuals):
    log_values = np.log1p(np.maximum(np.array([predictions, actuals], float), 0))
    return np.abs(log_values[0] - log_values[1]).mean()


def test_keying_error_model_meets_auc_threshold_on_test_split(spark, store):
    scored = as_dicts(
        learning.keying_error_model(
            spark, data_folder("sf0.01"), store_root=store.folder.path
        )
    )
    positive_scores, negative_scores = (
        np.array(
            [
                row["error_score"]
                for row in scored
                if row["data_split"] == "test" and row["is_error"] is label
            ]
        )
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.83
    assert all(0 <= row["error_score"] <= 1 for row in scored)
    assert store.area(QUALITY).read(
        "keying_error_quality"
    ).first().area_under_roc == pytest.approx(auc)


def test_held_out_audits_are_excluded_from_training(odd_book):
    features_df = materialise(
        keying_errors.compute_payment_signals(materialise(odd_book.valid))
    )
    labelled_df = keying_errors.with_labels(
        features_df, odd_book.table("payment_audits"), test_from=date(2020, 1, 1)
    )
    scores = column_by_key(
        keying_errors.with_score(labelled_df, keying_errors.fit(labelled_df)),
        "error_score",
        "transaction_id",
    )
    assert len(scores) == odd_book.payments.count()
    assert set(scores.values()) == {0.5}


def test_predicted_ultimates_outperform_incurred_baseline(spark, store):
    folder = data_folder("sf0.01")
    actuals = column_by_key(
        run_duckdb_query("FROM claim_outcomes", folder), "true_ultimate", "claim_id"
    )
    claims = as_dicts(
        learning.claim_ultimate_model(spark, folder, store_root=store.folder.path)
    )
    assert all(
        row["predicted_ultimate"] >= float(row["cumulative_paid"]) for row in claims
    )
    labelled = [row for row in claims if row["claim_id"] in actuals]
    model_error, incurred_error = (
        mean_absolute_log_error(
            [row[column] for row in labelled],
            [actuals[row["claim_id"]] for row in labelled],
        )
        for column in ("predicted_ultimate", "incurred")
    )
    assert model_error <= 0.75 * incurred_error
    metrics = store.area(QUALITY).read("claim_ultimate_errors").first()
    assert (metrics.model_error, metrics.incurred_error) == pytest.approx(
        (model_error, incurred_error)
    )


def test_claim_label_does_not_leak_into_its_own_prediction(spark):
    book = Book.open(spark, data_folder("sf0.001"))
    open_claims_df = claim_ultimates.open_claims(materialise(book.claim_fact))
    labelled_df = materialise(
        claim_ultimates.with_outcomes(open_claims_df, book.table("claim_outcomes"))
    )
    claim_id = labelled_df.filter("true_ultimate > 0").agg(F.min("claim_id")).first()[0]
    perturbed_label = F.col("true_ultimate") * F.when(
        F.col("claim_id") == claim_id, 1000
    ).otherwise(1)
    before, after = (
        column_by_key(
            claim_ultimates.with_prediction(df, claim_ultimates.cross_fit(df)),
            "predicted_ultimate",
            "claim_id",
        )
        for df in (
            labelled_df,
            labelled_df.withColumn("true_ultimate", perturbed_label),
        )
    )
    assert before[claim_id] == after[claim_id] and before != after
