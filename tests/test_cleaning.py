"""Tests for header and premium cleaning, ledger validation and downstream marts, using hand-computed results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from lossdev.operators import claim_reports, ledger, outliers
from lossdev.operators.snapshot import snapshot_as_of
from lossdev.sources.scratch import materialise
from tests.builders import estimate, header, payment, handler_row, yearly_rows
from tests.support import as_dicts, assert_same_rows, column_by_key, index_by_key

HEADERS = [
    header("lag20", "2021-01-01", "2021-01-21", closed="2024-02-01"),
    *[header("lag21", "2021-01-01", "2021-01-22")] * 3,
    header("ungrouped", "2021-01-01", "2021-03-02", group=None),
    header("by_group", "2021-01-01", None),
    header("by_portfolio", "2021-01-01", None, group="B"),
    header("neither", "2021-01-01", None, group=None),
    header("alone", "2021-01-01", None, portfolio=2),
]
TRANSACTIONS = [
    payment("T2", "lag20", "2021-01-21", "10.0"),
    payment("T10", "lag20", "2021-01-21", "10.0"),
    payment("respelt", "lag20", "2021-01-21", "10.00"),
    *[payment("twice", "lag21", "2025-12-31", "7")] * 2,
    payment("early", "by_group", "2021-01-20", "5"),
    payment("late", "lag20", "2026-01-01", "5"),
    payment("undated", "lag20", None, "5"),
    payment("tiny", "lag20", "2022-01-01", "0.004"),
    payment("untyped", "lag20", "2022-01-01", "-1", transaction_type=None),
    payment("refund", "lag20", "2022-01-01", "-1", transaction_type="Refund"),
    payment("stray", "LAG20", "2026-01-01", None),
    payment("unbounded", "alone", "2019-01-01", "3"),
    estimate("E1", "lag21", "2022-01-01", "100"),
    estimate("E2", "lag21", "2022-01-01", "-2"),
    estimate("E3", "lag21", "2022-01-01", "100"),
    estimate("E9", "lag21", "2021-06-01", "900"),
    payment("same_day", "lag21", "2022-01-01", "50"),
]
STAFF = [
    handler_row("H2"),
    handler_row("H10"),
    handler_row("boss", "Senior Management", None),
    handler_row("guest", "Visitor"),
]


@pytest.fixture(scope="module")
def book(make_book):
    raw_book = make_book(
        claims_header=HEADERS,
        claims_transactions=TRANSACTIONS,
        claims_handlers=STAFF,
        earned_premium=yearly_rows(
            "earned_premium_000", {2020: "10", 2021: None, 2023: "20.1", 2024: None}
        ),
        rate_changes=yearly_rows(
            "rate_change", {2021: "-0.25", 2023: None, 2024: "4", 2025: "0.25"}
        ),
    )
    return raw_book.using(claims=materialise(raw_book.claims))


@pytest.fixture(scope="module")
def claim_fact(book):
    return materialise(book.claim_fact)


def test_imputes_report_date_from_group_with_portfolio_fallback(book):
    assert column_by_key(
        book.claims.filter("report_date_was_imputed"), "report_date", "claim_id"
    ) == {
        "by_group": date(2021, 1, 21),
        "by_portfolio": date(2021, 1, 22),
        "neither": date(2021, 1, 22),
        "alone": None,
    }


def test_missing_rating_group_defaults_to_unclassified(book):
    rating_groups = column_by_key(
        book.claims.filter("rating_group_was_missing"), "rating_group", "claim_id"
    )
    assert rating_groups == {"ungrouped": "Unclassified", "neither": "Unclassified"}


def test_quarantined_rows_list_all_triggered_rules(book):
    assert column_by_key(book.quarantine, "rules_triggered", "transaction_id") == {
        "T2": "duplicate_transaction",
        "twice": "duplicate_transaction",
        "E3": "duplicate_transaction",
        "early": "date_out_of_bounds",
        "late": "date_out_of_bounds",
        "undated": "date_out_of_bounds",
        "tiny": "negative_or_zero_payment",
        "untyped": "negative_or_zero_payment",
        "stray": "orphan_claim_id,non_numeric_amount,date_out_of_bounds",
    }


def test_non_quarantined_rows_are_valid(book):
    valid_ids = {
        "T10",
        "respelt",
        "twice",
        "refund",
        "unbounded",
        "E1",
        "E2",
        "E9",
        "same_day",
    }
    assert set(index_by_key(book.valid, "transaction_id")) == valid_ids


def test_duplicate_groups_list_all_ids_in_lexicographic_order(book):
    assert set(
        index_by_key(ledger.duplicate_groups(book.staged), "transaction_ids")
    ) == {"T10,T2", "twice,twice", "E1,E3"}


def test_claim_fact_sums_payments_and_keeps_latest_case_reserve(claim_fact):
    measures = {
        claim_id: (
            row["cumulative_paid"],
            row["payment_count"],
            row["latest_case_reserve"],
        )
        for claim_id, row in index_by_key(claim_fact, "claim_id").items()
    }
    assert (measures["lag20"], measures["lag21"], measures["by_group"]) == (
        (20, 2, 0),
        (57, 2, -2),
        (0, 0, 0),
    )


def test_prior_reserve_is_latest_estimate_before_payment_date(book):
    prior_reserves = column_by_key(
        outliers.compare_to_case_reserve(book.valid), "prior_reserve", "transaction_id"
    )
    assert (
        prior_reserves["same_day"],
        prior_reserves["twice"],
        prior_reserves["T10"],
    ) == (900, -2, None)


def test_assigns_handler_by_claim_id_hash(claim_fact):
    def expected_handler(claim_id):
        return ["H10", "H2"][
            int(hashlib.md5(claim_id.encode()).hexdigest()[:8], 16) % 2
        ]

    assigned = column_by_key(
        claim_fact.dropna(subset=["handler_id"]), "handler_id", "claim_id"
    )
    assert assigned == {
        claim_id: expected_handler(claim_id)
        for claim_id in ("lag20", "lag21", "by_group")
    }


@pytest.mark.parametrize(
    "viewer, rule",
    [("H2", "handler_id = 'H2'"), ("boss", "portfolio_id = 1"), ("guest", "false")],
)
def test_filters_visible_claims_by_role(book, claim_fact, viewer, rule):
    visible_df = claim_reports.filter_visible_claims(
        claim_fact, book.table("claims_handlers"), handler_row(viewer)["email"]
    )
    assert_same_rows(visible_df, claim_fact.filter(rule))


def test_interpolates_missing_premium_and_rescales_percentage_rates(book):
    rows = sorted(as_dicts(book.premium_rates), key=lambda row: row["accident_year"])
    assert [row["earned_premium_000"] for row in rows] == [10, 15.05, 20.1, None, None]
    assert [row["rate_change_was_corrected"] for row in rows] == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert [row["cumulative_rate_index"] for row in rows] == pytest.approx(
        [None, 0.75, 0.75, 0.78, 0.975]
    )


def test_exception_log_describes_exclusions_and_corrections(book):
    expected = {
        (
            "stray",
            "orphan_claim_id",
        ): "excluded, claim_id=LAG20 not found in claims_header",
        ("undated", "date_out_of_bounds"): None,
        ("neither", "rating_group_missing"): "relabelled Unclassified",
        ("neither", "report_date_imputed"): "imputed report_date=2021-01-22",
        ("1-2021-A", "earned_premium_missing"): "interpolated earned_premium_000=15.1",
        (
            "1-2024-A",
            "rate_change_magnitude_corrected",
        ): "corrected rate_change=0.040000",
    }
    assert (
        expected.items()
        <= column_by_key(book.exceptions, "detail", "record_key", "rule_name").items()
    )


def test_snapshot_excludes_activity_after_as_of_date(book):
    as_of = date(2021, 1, 21)
    snapshot = snapshot_as_of(
        book.table("claims_header"), book.table("claims_transactions"), as_of
    )
    headers = index_by_key(snapshot.headers, "claim_id")
    assert {
        claim_id: row["transaction_count"] for claim_id, row in headers.items()
    } == {"lag20": 3, "by_group": 1, "alone": 1}
    assert (headers["lag20"]["status"], headers["lag20"]["close_date"]) == (
        "Open",
        None,
    )
    assert_same_rows(snapshot_as_of(*snapshot, as_of).headers, headers.values())


def test_triangle_forward_fills_from_first_payment(make_book):
    transactions = [
        payment("T1", "slow", "2022-06-01", "10"),
        payment("T2", "slow", "2024-12-31", "0.05"),
        payment("before_first_year", "old", "2016-02-01", "1"),
        payment("after_final_age", "old", "2022-01-01", "1000"),
    ]
    claims = [
        header("slow", "2021-01-01", "2021-01-01"),
        header("old", "2016-01-01", "2016-01-01"),
    ]
    triangle_df = make_book(
        claims_header=claims, claims_transactions=transactions
    ).triangle
    assert column_by_key(
        triangle_df, "cumulative_paid", "accident_year", "dev_age_months"
    ) == {
        (2016, 60): 1,
        (2016, 72): 1,
        (2021, 24): 10,
        (2021, 36): 10,
        (2021, 48): Decimal("10.05"),
        (2021, 60): Decimal("10.05"),
    }
