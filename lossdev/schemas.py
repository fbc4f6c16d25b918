"""Explicit schemas for every table read from files. Schemas are never inferred."""

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

EXTRACT_SCHEMAS = {
    "claims_header": (
        "claim_id string, portfolio_id bigint, rating_group string, accident_year int, accident_date date, "
        "report_date date, close_date date, status string, received_at timestamp"
    ),
    "claims_transactions": (
        "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount string, "
        "received_at timestamp"
    ),
    "earned_premium": "portfolio_id bigint, accident_year int, rating_group string, earned_premium_000 decimal(18,4)",
    "rate_changes": "portfolio_id bigint, accident_year int, rating_group string, rate_change decimal(12,6)",
}

ASSUMPTION_SCHEMAS = {
    "assumptions_by_group": (
        "portfolio_id bigint, rating_group string, plan_loss_ratio double, ext_tail_factor double, "
        "expense_ratio double"
    ),
    "assumptions_global": "parameter string, value double, note string",
    "claims_handlers": (
        "handler_id string, portfolio_id bigint, name string, email string, role string, assigned_rating_group string"
    ),
}

DIMENSION_SCHEMAS = {
    "dim_rating_group": "rating_group string, label string",
    "dim_development_age": "dev_age_months int, sequence_order int",
}

LABEL_SCHEMAS = {
    "claim_outcomes": (
        f"claim_id string, portfolio_id bigint, rating_group string, accident_year int, true_ultimate {MONEY}"
    ),
    "payment_audits": "transaction_id string, audited_on date, issue_type string, detail string",
}

MARTS = {
    "fct_claim": (
        "claim_id string, portfolio_id bigint, rating_group string, rating_group_was_missing boolean, "
        "accident_year int, accident_date date, report_date date, report_date_was_imputed boolean, close_date date, "
        f"status string, cumulative_paid {MONEY_TOTAL}, payment_count bigint, latest_case_reserve {MONEY}, "
        "dev_age_months_at_valuation int, handler_id string"
    ),
    "fct_claim_transactions": (
        "transaction_id string, claim_id string, portfolio_id bigint, rating_group string, accident_year int, "
        f"transaction_date date, transaction_type string, amount {MONEY}"
    ),
    "fct_triangle_cell": (
        "portfolio_id bigint, rating_group string, accident_year int, dev_age_months int, "
        f"incremental_paid {MONEY_TOTAL}, cumulative_paid {MONEY_TOTAL}"
    ),
    "fct_premium_rate": (
        "portfolio_id bigint, rating_group string, accident_year int, earned_premium_000 double, "
        "earned_premium_was_missing boolean, rate_change double, rate_change_was_corrected boolean, "
        "cumulative_rate_index double"
    ),
    "fct_data_quality_exceptions": "source_table string, record_key string, rule_name string, detail string",
    "dim_accident_year": "portfolio_id bigint, accident_year int, is_mature boolean",
}

QUARANTINE = {
    "quarantined_transactions": (
        "transaction_id string, claim_id string, transaction_date date, transaction_type string, amount_raw string, "
        f"amount_numeric {MONEY}, rule_name string, rules_triggered string"
    ),
}

# The transaction mart and the quarantine are stored as the two partitions of this table, so one pass writes both.
VALIDATED = {
    "judged_transactions": (
        f"{MARTS['fct_claim_transactions']}, amount_raw string, amount_numeric {MONEY}, rule_name string, "
        "rules_triggered string, table_name string"
    ),
}

# Imported runs may lack the last five columns of reserve_history, which are then read as null.
HISTORY = {
    "reserving_runs": (
        "run_id string, invocation_id string, trend_source string, run_timestamp timestamp, label string, "
        "is_promoted boolean"
    ),
    "parameter_history": "run_id string, portfolio_id bigint, parameter_name string, rating_group string, value double",
    "reserve_history": (
        "run_id string, portfolio_id bigint, rating_group string, accident_year int, method string, scenario string, "
        "paid_to_date double, ultimate double, reserve double, loss_ratio double, expense_ratio double, "
        f"combined_ratio double, exact_paid_to_date {MONEY_TOTAL}"
    ),
    "cover_history": (
        "run_id string, portfolio_id bigint, booked_method string, scenario string, inflation_shock double, "
        "stressed_reserve double, booked_reserve double, attachment double, exhaustion double, adc_limit double, "
        "premium double, recovery double, net_benefit double"
    ),
}

SCHEMAS = {
    **EXTRACT_SCHEMAS,
    **ASSUMPTION_SCHEMAS,
    **DIMENSION_SCHEMAS,
    **LABEL_SCHEMAS,
    **MARTS,
    **QUARANTINE,
    **VALIDATED,
    **HISTORY,
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
