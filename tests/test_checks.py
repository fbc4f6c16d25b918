"""Tests for the data quality checks and the defect injection used to score them."""

import math
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from lossdev import Book, schemas
from lossdev.jobs import drills
from lossdev.operators import checks, defects, outliers, raw_checks, warehouse_tests
from lossdev.sources.csv_files import read_csv
from tests.builders import (
    assumptions,
    global_parameter_rows,
    make_df,
    header,
    payment,
    handler_row,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    column_by_key,
    data_folder,
    index_by_key,
)

DEFECT_RATES = defects.DefectRates(0.02, 0.04, 0.05, 0.02, 0.03, 0.03)
SEED = 7


@pytest.fixture(scope="module")
def book(spark):
    return Book.open(spark, data_folder("sf0.001"))


@pytest.fixture(scope="module")
def clean_ledger(book):
    return index_by_key(book.valid, "transaction_id")


@pytest.fixture(scope="module")
def drill(spark, book, tmp_path_factory):
    """Inject defects and return the defect log and a reader for the corrupted CSV tables."""
    folder = tmp_path_factory.mktemp("drill")
    defect_log = as_dicts(drills.inject_defects(book, str(folder), SEED, DEFECT_RATES))
    return defect_log, lambda table: read_csv(
        spark, f"{folder}/extract/{table}.csv", schemas.SCHEMAS[table]
    )


def failures(results_df):
    return column_by_key(
        results_df.filter("not passed"), "failures", "test_name", "target"
    )


def test_nulls_fail_only_the_null_check(spark):
    df = make_df(
        spark,
        "id int, code string, size int",
        [(1, None, None), (2, "x1", 0), (3, "A", 10), (4, "A", 11)],
    )
    row_checks = {
        "filled": checks.is_missing("code"),
        "known": checks.is_not_in_set("code", ["A"]),
        "letters": checks.violates_pattern("code", "^[A-Z]+$"),
        "in_range": checks.is_out_of_range("size", above=0, high=10),
    }
    flagged = index_by_key(
        checks.count_failures_by_key(df, F.col("id"), row_checks),
        "check_name",
        "record_key",
    )
    assert set(flagged) == {
        ("filled", 1),
        ("known", 2),
        ("letters", 2),
        ("in_range", 2),
        ("in_range", 4),
    }


def test_table_checks_find_duplicate_keys_orphan_keys_and_decreasing_values(spark):
    df = make_df(
        spark,
        "key string, age int, paid int",
        [("a", 1, 5), ("a", 2, 4), (None, 1, 1), (None, 2, 1)],
    )
    assert column_by_key(
        checks.find_duplicate_keys(df, ["key"]), "row_count", "key"
    ) == {"a": 2}
    assert column_by_key(
        checks.find_orphan_keys(df, "key", df.filter("key is null")), "row_count", "key"
    ) == {"a": 2}
    assert column_by_key(
        checks.find_decreasing_rows(df, "paid", ["key"], "age"), "age", "key"
    ) == {"a": 2}


def test_invalid_assumptions_fail_only_expected_checks(make_book):
    invalid_book = make_book(
        assumptions_by_group=[
            assumptions(),
            assumptions(plan_loss_ratio=None),
            assumptions("Z", expense_ratio=0.0),
        ],
        assumptions_global=global_parameter_rows(cred_full=None)[1:],
        claims_handlers=[handler_row("H1"), handler_row("H2", role="Visitor")],
    )
    assert failures(warehouse_tests.assumption_tests(invalid_book.table)) == {
        ("unique", "assumptions_by_group.key"): 1,
        ("not_null", "assumptions_by_group.plan_loss_ratio"): 1,
        ("accepted_values", "assumptions_by_group.rating_group"): 1,
        ("accepted_range", "assumptions_by_group.expense_ratio"): 1,
        ("complete", "assumptions_global.parameter"): 2,
        ("accepted_values", "claims_handlers.role"): 1,
    }


def test_invalid_covers_fail_only_expected_checks(make_book):
    valid_row = {
        "run_id": "r",
        "portfolio_id": 1,
        "booked_method": "ChainLadder",
        "scenario": "Breakeven",
        "adc_limit": 1,
    }
    invalid_book = make_book(
        reserving_runs=[{"run_id": "r"}],
        cover_history=[
            valid_row,
            {**valid_row, "booked_method": "Guess", "adc_limit": None},
            *[{**valid_row, "run_id": "x"}] * 2,
        ],
    )
    assert failures(warehouse_tests.cover_tests(invalid_book.table)) == {
        ("unique", "cover_history.key"): 1,
        ("not_null", "cover_history.adc_limit"): 1,
        ("accepted_values", "cover_history.booked_method"): 1,
        ("relationships", "cover_history.run_id"): 2,
    }


def test_defects_match_configured_rates_with_at_most_one_per_record(
    book, clean_ledger, drill
):
    injected_counts = Counter(
        row["issue_type"]
        for row in index_by_key(drill[0], "table_name", "record_key").values()
    )
    claims = as_dicts(book.claim_cohorts)
    payment_count = sum(
        row["transaction_type"] == "Payment" for row in clean_ledger.values()
    )
    eligible_counts = {
        **dict.fromkeys(["missing_rating_group", "missing_report_date"], len(claims)),
        **dict.fromkeys(["decimal_point_error", "negative_payment"], payment_count),
        **dict.fromkeys(
            ["text_placeholder", "duplicate_transaction"], len(clean_ledger)
        ),
    }
    for issue, record_count in eligible_counts.items():
        expected = getattr(DEFECT_RATES, issue) * record_count
        assert abs(injected_counts[issue] - expected) <= 4 * math.sqrt(expected), issue
    portfolio_count = len({claim["portfolio_id"] for claim in claims})
    expected_per_portfolio = {
        "orphan_claim_id": 3,
        "date_out_of_bounds": 3,
        "magnitude_error": 1,
        "missing_value": 1,
    }
    assert {
        issue: injected_counts[issue] / portfolio_count
        for issue in expected_per_portfolio
    } == expected_per_portfolio


def test_ledger_changes_match_defect_log(clean_ledger, drill):
    defect_log, read_corrupted = drill
    fields = ["claim_id", "transaction_date", "transaction_type", "amount"]

    def stringify(rows):
        return {
            key: {n: "" if row[n] is None else str(row[n]) for n in fields}
            for key, row in rows.items()
        }

    expected = stringify(clean_ledger)
    for defect in (
        row for row in defect_log if row["table_name"] == "claims_transactions"
    ):
        key, old, new = defect["record_key"], defect["old_value"], defect["new_value"]
        if defect["issue_type"] == "duplicate_transaction":
            assert key == new and new not in expected
            expected[new] = expected[old]
        else:
            field_by_issue = {
                "orphan_claim_id": "claim_id",
                "date_out_of_bounds": "transaction_date",
            }
            field = field_by_issue.get(defect["issue_type"], "amount")
            assert expected[key][field] == old != new
            expected[key][field] = new
    assert (
        stringify(index_by_key(read_corrupted("claims_transactions"), "transaction_id"))
        == expected
    )


def test_decimal_point_error_shifts_amount_by_one_place(drill):
    for defect in (
        row for row in drill[0] if row["issue_type"] == "decimal_point_error"
    ):
        old = Decimal(defect["old_value"])
        assert Decimal(defect["new_value"]) in (
            old * 10,
            (old / 10).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )


def test_seeded_defect_injection_is_independent_of_row_order(book, drill):
    repartitioned_book = Book(lambda table: book.table(table).repartition(3))
    assert_same_rows(
        defects.build_defect_log(
            drills.corrupt_book(repartitioned_book, SEED, DEFECT_RATES)
        ),
        drill[0],
    )


def test_scores_match_check_results_on_written_files(book, drill):
    defect_log, read_corrupted = drill
    raw_tables = {table: read_corrupted(table) for table in schemas.EXTRACT_SCHEMAS}
    raw_tables["claims_transactions"] = raw_tables["claims_transactions"].fillna(
        {"amount": ""}
    )
    findings = as_dicts(raw_checks.findings(raw_tables.get))
    scores = index_by_key(drills.score_checks(book, SEED, DEFECT_RATES), "issue_type")
    assert len(scores) == 10
    for issue, score in scores.items():
        injected_keys = {
            row["record_key"] for row in defect_log if row["issue_type"] == issue
        }
        flagged_keys = {
            row["record_key"]
            for row in findings
            if row["check_name"] == score["check_name"]
        }
        counts = score["true_count"], score["flagged_count"], score["true_positives"]
        assert counts == (
            len(injected_keys),
            len(flagged_keys),
            len(injected_keys & flagged_keys),
        )
        assert score["recall"] == 1 or issue in (
            "decimal_point_error",
            "magnitude_error",
        )
    assert scores["duplicate_transaction"]["precision"] <= 0.5


def test_rejects_defect_rates_summing_above_one(book):
    with pytest.raises(ValueError, match="more than 1"):
        defects.corrupt_headers(
            book.table("claims_header"), SEED, defects.DefectRates(0.6, 0.6)
        )


def test_baselines_pool_unequal_claim_sizes_and_are_numerically_stable(make_book):
    amounts = {
        "A": ["1.00", "20.00", "300.00", "4.50", "50.00", "6000.00", "7.00"],
        "B": [f"5000000.0{pennies}" for pennies in (1, 2, 4, 1, 3, 9, 2)],
        None: ["10.00"] * 7,
    }
    headers = [
        header(f"{group}{claim}", group=group) for group in amounts for claim in "aabcd"
    ]
    ledger = [
        payment(f"{group}{i}", f"{group}{claim}", "2020-02-01", amount)
        for group, group_amounts in amounts.items()
        for i, (claim, amount) in enumerate(zip("aaaabcd", group_amounts))
    ]
    book = make_book(claims_header=headers, claims_transactions=ledger)
    baselines = outliers.payment_baselines(
        book.staged, book.table("claims_header")
    ).collect()
    actual = {row.rating_group: (row.log_mean, row.log_deviation) for row in baselines}
    assert actual[None] == (pytest.approx(math.log(10)), None)
    for group in "AB":
        log_amounts = [math.log(float(amount)) for amount in amounts[group]]
        assert actual[group] == pytest.approx(
            (statistics.mean(log_amounts), statistics.stdev(log_amounts)),
            rel=1e-5,
            abs=0,
        )
