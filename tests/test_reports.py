"""Tests for reports and audits against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lossdev import Settings, schemas
from lossdev.operators import checks, slices, warehouse_tests
from lossdev.plans import history, marts, reporting, reserving, validation
from lossdev.sources.layout import QUALITY
from lossdev.vocabulary import (
    ASSUMED_STRESS,
    BORNHUETTER_FERGUSON,
    BREAKEVEN,
    CHAIN_LADDER,
    EXPECTED_CLAIMS,
)
from tests.builders import (
    assumptions,
    global_parameter_rows,
    estimate,
    make_df,
    header,
    utc_timestamp,
    payment,
    handler_row,
    yearly_rows,
    write_tables,
)
from tests.support import as_dicts, column_by_key, index_by_key

# Use only two development ages so the projections are easy to verify by hand.
TWO_YEAR_SETTINGS = Settings(first_year=2024, final_age_months=24)


def run_row(run_id: str, is_promoted: bool) -> dict:
    metadata = {
        "invocation_id": "inv",
        "run_timestamp": utc_timestamp("2026-01-02"),
        "trend_source": "Assumed",
    }
    return {
        "run_id": run_id,
        "label": f"{run_id} label",
        "is_promoted": is_promoted,
        **metadata,
    }


def result(
    run_id: str,
    year: int,
    paid: float,
    ultimate: float | None,
    method: str = BORNHUETTER_FERGUSON,
) -> dict:
    cohort = {
        "run_id": run_id,
        "portfolio_id": 1,
        "rating_group": "A",
        "accident_year": year,
    }
    return {
        **cohort,
        "method": method,
        "scenario": "Base",
        "paid_to_date": paid,
        "ultimate": ultimate,
    }


def cover_row(
    method: str | None,
    scenario: str | None,
    stressed_reserve: float,
    run_id: str | None = "booked",
    **overrides,
) -> dict:
    terms = {
        "attachment": 100.0,
        "exhaustion": 150.0,
        "adc_limit": 50.0,
        "inflation_shock": stressed_reserve / 1000,
    }
    key = {
        "run_id": run_id,
        "portfolio_id": 1,
        "booked_method": method,
        "scenario": scenario,
    }
    return {**key, **terms, "stressed_reserve": stressed_reserve, **overrides}


def parameter_row(
    run_id: str, name: str, value: float, group: str | None = None
) -> dict:
    return {
        "run_id": run_id,
        "portfolio_id": 1,
        "parameter_name": name,
        "rating_group": group,
        "value": value,
    }


def select_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(
        (tuple(row[column] for column in columns) for row in as_dicts(df)), key=str
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the test tables and return their folder.

    Accident year 2024 has incremental payments of 100 and 50, and 2025 has 200. Earned premium is 1,000 per year.
    """
    logged_params = {"loss_trend": 0.0, "cred_full": 4.0, "cred_mature_years": 1.0}
    tables = {
        "claims_header": [
            header("old", "2024-03-01", "2024-03-11", closed="2024-03-31"),
            header("new", "2025-06-01", "2025-12-01"),
        ],
        "claims_transactions": [
            estimate("T1", "old", "2024-03-11", "120"),
            payment("T2", "old", "2024-03-11", "100"),
            payment("T3", "old", "2025-12-05", "50"),
            estimate("T0", "old", "2025-12-06", "0"),
            payment("T4", "new", "2025-12-01", "150"),
            payment("T5", "new", "2025-12-02", "50"),
            payment("T6", "new", "2025-12-02", "50"),
            payment("T7", "new", "2025-11-30", "9"),
        ],
        "earned_premium": yearly_rows("earned_premium_000", {2024: "1", 2025: "1"}),
        "rate_changes": yearly_rows("rate_change", {2024: "0", 2025: "0"}),
        "assumptions_by_group": [assumptions()],
        "assumptions_global": global_parameter_rows(**logged_params),
        "claims_handlers": [handler_row("H1")],
        "reserving_runs": [
            run_row("booked", True),
            {**run_row("draft", False), "invocation_id": None},
        ],
        "parameter_history": [
            *[
                parameter_row("booked", name, value)
                for name, value in logged_params.items()
            ],
            parameter_row("booked", "plan_loss_ratio", 0.45, "A"),
            parameter_row("draft", "loss_trend", 0.1),
            parameter_row("draft", "cred_full", 4.0),
            parameter_row("draft", "adc_rate_on_line", 0.2),
        ],
        "reserve_history": [
            result("booked", 2024, 150, 200),
            result("booked", 2025, 200, 400),
            {**result("booked", 2025, 200, 500), "scenario": "Extension"},
            result("booked", 2025, 200, 300, CHAIN_LADDER),
            result("booked", 2025, 200, 700, EXPECTED_CLAIMS),
            result("draft", 2024, 150, None),
            result("draft", 2025, 200, 370),
        ],
        "cover_history": [
            *[cover_row(BORNHUETTER_FERGUSON, ASSUMED_STRESS, 150.0)] * 2,
            cover_row(BORNHUETTER_FERGUSON, BREAKEVEN, 400.0),
            cover_row(CHAIN_LADDER, ASSUMED_STRESS, 100.0),
            cover_row(EXPECTED_CLAIMS, ASSUMED_STRESS, 120.0),
            cover_row(EXPECTED_CLAIMS, ASSUMED_STRESS, 121.0, adc_limit=None),
            cover_row(CHAIN_LADDER, ASSUMED_STRESS, 101.0, portfolio_id=2),
            cover_row("Guess", BREAKEVEN, 1.0),
            cover_row(CHAIN_LADDER, None, 1.0, None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("reports"), tables)


def test_booked_position_uses_ratio_of_sums(spark, folder):
    total_df = reporting.booked_position(spark, folder, TWO_YEAR_SETTINGS).filter(
        "grain = 'portfolio'"
    )
    (actual,) = select_sorted_tuples(
        total_df,
        "ultimate",
        "reserve",
        "earned_premium",
        "loss_ratio",
        "combined_ratio",
    )
    assert actual == pytest.approx((600, 250, 2000, 0.3, 0.6))


def test_payout_pattern_denominator_only_includes_cohorts_observed_at_each_age(
    spark, folder
):
    pattern_df = reporting.payout_pattern(spark, folder, TWO_YEAR_SETTINGS).filter(
        F.col("method") == BORNHUETTER_FERGUSON
    )
    assert column_by_key(pattern_df, "paid_share", "dev_age_months") == pytest.approx(
        {12: 300 / 600, 24: 150 / 200}
    )


def test_method_spread_is_max_minus_min(spark, folder):
    cohort_df = reporting.method_comparison(spark, folder).filter(
        "grain = 'cohort' AND accident_year = 2025"
    )
    assert select_sorted_tuples(cohort_df, "method_spread") == [(400,)]


def test_claim_kpis_exclude_duplicates_and_payments_before_report_date(spark, folder):
    total_df = reporting.claim_kpis(spark, folder).filter("grain = 'portfolio'")
    columns = (
        "claim_count",
        "average_severity",
        "closure_rate",
        "avg_time_to_settle_days",
        "avg_open_claim_age_days",
    )
    assert select_sorted_tuples(total_df, *columns) == [(2, 175, 0.5, 20, 30)]


def test_runs_are_compared_on_shared_cohorts(spark, folder):
    columns = (
        "run_id",
        "shared_cohorts",
        "unshared_cohorts",
        "reserve",
        "promoted_reserve",
        "reserve_change",
    )
    assert select_sorted_tuples(history.compare_runs(spark, folder), *columns) == [
        ("draft", 1, 1, 170, 200, -30)
    ]
    assert column_by_key(
        history.compare_run_parameters(spark, folder), "change_type", "parameter_name"
    ) == {
        "loss_trend": "changed",
        "adc_rate_on_line": "added",
        "cred_mature_years": "removed",
        "plan_loss_ratio": "removed",
    }


def test_replay_applies_logged_plan_loss_ratio_to_current_claims(spark, folder):
    # The experience loss ratio is 0.15 with credibility 0.5. Expected claims per year are 300 with the
    # logged plan loss ratio (0.45) and 375 with the current one (0.6).
    replay = index_by_key(
        history.replay_promoted_run(spark, folder, TWO_YEAR_SETTINGS), "method"
    )[EXPECTED_CLAIMS]
    columns = (
        "recorded_reserve",
        "replayed_reserve",
        "current_reserve",
        "data_effect",
        "assumption_effect",
    )
    assert [replay[column] for column in columns] == pytest.approx(
        [500, 250, 400, 0.5, 1.6]
    )


def test_reserve_rolls_forward_from_prior_year_valuation(spark, folder):
    # At the prior-year valuation the experience loss ratio was 0.1, giving expected claims of 350 for 2024.
    by_method = index_by_key(
        reserving.reserve_roll_forward(spark, folder, TWO_YEAR_SETTINGS).drop(
            "portfolio_id", "rating_group"
        ),
        "method",
    )
    assert list(by_method[CHAIN_LADDER].values())[1:] == pytest.approx(
        [0, 300, 50, 250, 100]
    )
    assert list(by_method[EXPECTED_CLAIMS].values())[1:] == pytest.approx(
        [250, 375, 25, 250, 400]
    )


def test_roll_forward_reconciles_for_rows_without_nulls(spark, odd_folder):
    rows = index_by_key(
        reserving.reserve_roll_forward(spark, odd_folder),
        "portfolio_id",
        "rating_group",
        "method",
    )
    complete_rows = [
        list(map(float, list(row.values())[3:]))
        for row in rows.values()
        if None not in row.values()
    ]
    assert 0 < len(complete_rows) < len(rows)
    for opening, current, prior, paid, closing in complete_rows:
        assert opening + current + prior - paid == pytest.approx(closing, abs=1e-5)


def test_claim_statement_forward_fills_case_reserve(spark, folder):
    statement_df = marts.claim_statement(spark, folder).filter("claim_id = 'old'")
    assert select_sorted_tuples(
        statement_df,
        "entry_no",
        "transaction_id",
        "paid_to_date",
        "case_reserve",
        "incurred_movement",
    ) == [
        (1, "T1", 0, 120, 120),
        (2, "T2", 100, 120, 100),
        (3, "T3", 150, 120, 50),
        (4, "T0", 150, 0, -120),
    ]


def test_handler_payments_group_by_any_attribute_and_count_distinct_claims_per_period(
    spark, folder
):
    yearly_df = reporting.handler_payments(spark, folder).filter(
        "grain IN ('year', 'all')"
    )
    expected = [
        ("H1", 2024, 1, 1, 100),
        ("H1", 2025, 3, 2, 250),
        ("H1", None, 4, 2, 350),
    ]
    assert (
        select_sorted_tuples(
            yearly_df,
            "handler_id",
            "calendar_year",
            "payment_count",
            "claims_paid",
            "paid",
        )
        == expected
    )
    by_status_df = reporting.handler_payments(
        spark, folder, by=["status"], where="calendar_year = 2025"
    )
    assert column_by_key(by_status_df.filter("grain = 'all'"), "paid", "status") == {
        "Closed": 50,
        "Open": 200,
    }


def test_reserve_slice_groups_by_age_or_label_within_each_run(spark, folder):
    booked_filter = f"method = '{BORNHUETTER_FERGUSON}' AND scenario = 'Base'"
    by_age_df = reporting.reserve_slice(spark, folder, where=booked_filter).filter(
        "grain = 'age'"
    )
    assert select_sorted_tuples(
        by_age_df,
        "run_id",
        "dev_age_months",
        "unprojected_cohorts",
        "paid",
        "reserve_share",
    ) == [
        ("booked", 12, 0, 200, 0.8),
        ("booked", 24, 0, 150, 0.2),
        ("draft", 12, 0, 200, 1),
        ("draft", 24, 1, None, None),
    ]
    tables = [
        spark.read.parquet(f"{folder}/{table}.parquet")
        for table in ("reserve_history", "reserving_runs")
    ]
    labels_df = make_df(
        spark,
        schemas.DIMENSION_SCHEMAS["dim_rating_group"],
        [("A", "Vans"), ("A", "Vans")],
    )
    by_label_df = slices.reserve_slice(
        *tables,
        {"label": ["group_label"]},
        f"is_promoted AND {booked_filter}",
        labels_df,
    )
    assert column_by_key(by_label_df, "reserve", "group_label") == {
        "Vans": 250,
        None: 250,
    }


def test_promoted_run_status_reports_partially_stored_portfolios(spark, folder):
    (status,) = as_dicts(history.promoted_run_status(spark, folder))
    assert list(status.values()) == [
        "booked",
        "inv",
        "Assumed",
        utc_timestamp("2026-01-02"),
        "booked label",
        1,
        1,
        1,
        2,
        1,
    ]


def test_run_tests_persist_duplicate_key_failures(spark, store, tmp_path, caplog):
    tables = {
        "reserving_runs": [
            run_row("booked", True),
            *(run_row(f"empty {i}", False) for i in range(30)),
        ],
        "parameter_history": [parameter_row("booked", "loss_trend", 0.0)],
        "reserve_history": [result("booked", 2025, 1, 2)] * 2,
    }
    results_df = history.run_test_results(
        spark, write_tables(tmp_path, tables), store_root=store.folder.path
    )
    assert not any(row.passed for row in results_df.collect())
    assert (
        column_by_key(
            store.area(QUALITY).read("run_tests"), "repeated_result_keys", "run_id"
        )["booked"]
        == 1
    )
    assert f"run_tests: 31 findings, all stored in {store.folder.path}" in caplog.text


def test_stored_cover_report_handles_layer_boundaries_and_conflicting_rows(
    spark, folder
):
    report_df = reporting.stored_cover_report(spark, folder)
    assert select_sorted_tuples(
        report_df, "portfolio_id", "booked_method", "stress_position", "shock_headroom"
    ) == [
        (1, BORNHUETTER_FERGUSON, "exhausted", 0.25),
        (1, CHAIN_LADDER, "below", None),
        (1, EXPECTED_CLAIMS, None, None),
        (2, CHAIN_LADDER, "inside", None),
    ]


def test_cover_audit_counts_each_failure_type(spark, folder):
    audit_df = history.cover_test_results(spark, folder)
    assert select_sorted_tuples(audit_df, *audit_df.columns) == [
        ("booked", True, 8, 1, 1, 2, 2, 2, False),
        ("draft", True, 0, 0, 0, 0, 0, 0, False),
        (None, False, 1, 1, 0, 1, 0, 0, False),
    ]


def test_table_audit_and_duplicate_report_detect_injected_errors(spark, folder):
    failed_df = validation.audit_tables(spark, folder).filter("NOT passed")
    expected = [
        ("claims_transactions", 8, 1),
        ("duplicate_groups", 1, 1),
        ("reserving_runs.invocation_id", 2, 1),
    ]
    assert (
        select_sorted_tuples(failed_df, "target", "table_rows", "counted_rows")
        == expected
    )
    assert select_sorted_tuples(
        validation.duplicate_members(spark, folder), "copy_no", "transaction_id"
    ) == [(1, "T5"), (2, "T6")]


def test_row_count_bounds_are_inclusive_and_apply_to_empty_tables(spark):
    bounds = [(3, 3), (4, None), (None, 2), (None, None)]
    count_checks = [
        checks.RowCountCheck("size", str(limits), F.col("id") < 3, *limits)
        for limits in bounds
    ]
    for num_rows, expected in (
        (9, [True, False, False, True]),
        (0, [False, False, True, True]),
    ):
        assert [
            row.passed
            for row in checks.check_row_counts(
                spark.range(num_rows), *count_checks
            ).collect()
        ] == expected


def test_warehouse_tests_detect_invalid_marts(spark, make_book):
    book = make_book(
        claims_header=[header("C")],
        claims_transactions=[payment("T", "C", "2020-01-01", "5")],
    )
    invalid_marts = {
        "fct_claim": book.claim_fact.withColumns(
            {"cumulative_paid": F.lit(-1), "handler_id": F.lit("nobody")}
        ),
        "fct_claim_transactions": book.valid.union(book.valid).withColumn(
            "claim_id", F.lit("gone")
        ),
        "fct_triangle_cell": book.triangle.withColumn(
            "cumulative_paid", 100 - F.col("dev_age_months")
        ),
        "fct_premium_rate": book.premium_rates,
        "dim_accident_year": make_df(
            spark, schemas.MARTS["dim_accident_year"], [(1, 2020, True)] * 2
        ),
    }
    results_df = warehouse_tests.warehouse_tests(
        lambda table: (
            invalid_marts[table] if table in invalid_marts else book.table(table)
        )
    )
    assert column_by_key(
        results_df.filter("NOT passed"), "failures", "test_name", "target"
    ) == {
        ("accepted_range", "fct_claim.cumulative_paid"): 1,
        ("relationships", "fct_claim.handler_id"): 1,
        ("unique", "fct_claim_transactions.transaction_id"): 1,
        ("relationships", "fct_claim_transactions.claim_id"): 2,
        ("never_falls", "fct_triangle_cell.cumulative_paid"): 5,
        ("unique", "dim_accident_year.key"): 1,
    }


def test_payment_quantiles_preserve_decimal_precision_for_large_amounts(
    spark, tmp_path
):
    amounts = [
        Decimal("1234567890123456.00") + Decimal(pennies) / 100
        for pennies in range(1, 101)
    ]
    transactions = [
        payment(f"T{amount}", "C", "2020-01-01", str(amount)) for amount in amounts
    ]
    quantiles_df = reporting.approx_payment_quantiles(
        spark,
        write_tables(
            tmp_path,
            {"claims_header": [header("C")], "claims_transactions": transactions},
        ),
    )
    assert select_sorted_tuples(quantiles_df, "p50", "p90", "p99", "max_amount") == [
        tuple(amounts[i] for i in (49, 89, 98, 99))
    ]
