"""Data quality tests for the staged tables, marts, assumptions and stored cover valuations.

Each test returns a failure count instead of raising, so a failing test does not block the others.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.operators import checks, ledger, raw_checks
from lossdev.operators.checks import RowCountCheck
from lossdev.operators.relational import union_all
from lossdev.operators.skew import skew_aware_join
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.tables import Source
from lossdev.vocabulary import (
    CELL_KEY,
    CLAIM_KEY,
    CLOSED,
    COHORT_KEY,
    ESTIMATE,
    GLOBAL_PARAMETERS,
    GROUP_KEY,
    GROUP_PARAMETERS,
    HANDLER_ROLE,
    METHODS,
    OPEN,
    OVERSIGHT_ROLES,
    PAYMENT,
    PORTFOLIO_KEY,
    UNCLASSIFIED,
)

# A row test is (test name, column, failure condition); a uniqueness test maps a name to its key columns.
RowTest = tuple[str, str, Column]

ASSUMPTION_KEYS = {
    "assumptions_by_group": GROUP_KEY,
    "assumptions_global": ["parameter"],
    "claims_handlers": ["handler_id"],
}
DIMENSION_KEYS = {
    "dim_rating_group": ["rating_group"],
    "dim_development_age": ["dev_age_months"],
}


def not_null(column: str) -> RowTest:
    return "not_null", column, checks.is_missing(column)


def accepted_values(column: str, values: Sequence[str | int]) -> RowTest:
    return "accepted_values", column, checks.is_not_in_set(column, values)


def accepted_range(column: str, **bounds: checks.Bound) -> RowTest:
    return "accepted_range", column, checks.is_out_of_range(column, **bounds)


def run_table_tests(
    source: Source,
    table: str,
    *row_tests: RowTest,
    unique: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Run a table's row tests in a single scan, plus a uniqueness test for each key in ``unique``."""
    df = source(table)
    results = [
        checks.summarise_violations(
            checks.find_duplicate_keys(df, key), "unique", f"{table}.{name}"
        )
        for name, key in (unique or {}).items()
    ]
    if row_tests:
        row_checks = {
            (test, f"{table}.{column}"): is_violation
            for test, column, is_violation in row_tests
        }
        results.append(checks.count_failures(df, row_checks))
    return union_all(results)


def run_relationship_test(
    source: Source, table: str, key: str, parent: str
) -> DataFrame:
    orphan_keys = checks.find_orphan_keys(source(table), key, source(parent))
    return checks.summarise_violations(
        orphan_keys, "relationships", f"{table}.{key}", weight="row_count"
    )


def warehouse_tests(source: Source, settings: Settings = DEFAULTS) -> DataFrame:
    """Run 30 tests on the raw tables, handlers table and marts, and return the failure count for each."""
    groups = settings.rating_groups
    rate_band = float(settings.rate_band)
    decreases = checks.find_decreasing_rows(
        source("fct_triangle_cell"), "cumulative_paid", COHORT_KEY, "dev_age_months"
    )
    return _combine_test_results(
        run_table_tests(
            source,
            "claims_header",
            not_null("claim_id"),
            accepted_values("status", [OPEN, CLOSED]),
            unique=_single_column_keys("claim_id"),
        ),
        run_table_tests(
            source,
            "claims_transactions",
            not_null("transaction_id"),
            not_null("claim_id"),
            accepted_values("transaction_type", [PAYMENT, ESTIMATE]),
            unique=_single_column_keys("transaction_id"),
        ),
        run_table_tests(
            source, "earned_premium", accepted_values("rating_group", groups)
        ),
        run_table_tests(
            source, "rate_changes", accepted_values("rating_group", groups)
        ),
        run_table_tests(
            source,
            "claims_handlers",
            not_null("handler_id"),
            not_null("email"),
            unique=_single_column_keys("handler_id", "email"),
        ),
        run_table_tests(
            source,
            "fct_claim",
            not_null("claim_id"),
            accepted_values("rating_group", [*groups, UNCLASSIFIED]),
            accepted_range("cumulative_paid", low=0),
            unique=_single_column_keys("claim_id"),
        ),
        run_table_tests(
            source,
            "fct_claim_transactions",
            not_null("transaction_id"),
            unique=_single_column_keys("transaction_id"),
        ),
        run_table_tests(
            source,
            "fct_triangle_cell",
            accepted_values("dev_age_months", settings.ages),
            accepted_range("cumulative_paid", low=0),
            unique={"key": CELL_KEY},
        ),
        run_table_tests(
            source,
            "fct_premium_rate",
            not_null("earned_premium_000"),
            accepted_range("earned_premium_000", above=0),
            accepted_range("rate_change", low=-rate_band, high=rate_band),
            unique={"key": COHORT_KEY},
        ),
        run_table_tests(
            source,
            "dim_accident_year",
            unique={"key": [*PORTFOLIO_KEY, "accident_year"]},
        ),
        run_relationship_test(source, "fct_claim", "handler_id", "claims_handlers"),
        run_relationship_test(
            source, "fct_claim_transactions", "claim_id", "fct_claim"
        ),
        checks.summarise_violations(
            decreases, "never_falls", "fct_triangle_cell.cumulative_paid"
        ),
    )


def run_key_tests(source: Source, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Check that each table's key is non-null and unique, as downstream joins require."""
    results = [
        run_table_tests(source, table, *map(not_null, key), unique={"key": key})
        for table, key in keys.items()
    ]
    return _combine_test_results(*results)


def assumption_tests(source: Source, settings: Settings = DEFAULTS) -> DataFrame:
    """Run key, completeness, range and accepted-value tests on the assumption tables."""
    groups = settings.rating_groups
    is_set = F.col("value").isNotNull() & F.col("parameter").isin(*GLOBAL_PARAMETERS)
    completeness_result = source("assumptions_global").agg(
        F.lit("complete").alias("test_name"),
        F.lit("assumptions_global.parameter").alias("target"),
        (
            len(GLOBAL_PARAMETERS)
            - F.count_distinct(F.when(is_set, F.col("parameter")))
        ).alias("failures"),
    )
    return _combine_test_results(
        run_key_tests(source, ASSUMPTION_KEYS),
        completeness_result,
        run_table_tests(
            source,
            "assumptions_by_group",
            accepted_values("rating_group", groups),
            *map(not_null, GROUP_PARAMETERS),
            *[accepted_range(name, above=0) for name in GROUP_PARAMETERS],
        ),
        run_table_tests(
            source,
            "claims_handlers",
            not_null("role"),
            accepted_values("role", [HANDLER_ROLE, *OVERSIGHT_ROLES]),
            accepted_values("assigned_rating_group", groups),
        ),
    )


def cover_tests(source: Source) -> DataFrame:
    """Check that every stored cover valuation is complete, is unique and references a registered run."""
    return _combine_test_results(
        run_table_tests(
            source,
            "cover_history",
            *map(not_null, ["run_id", "scenario", "adc_limit"]),
            accepted_values("booked_method", METHODS),
            unique={"key": ["run_id", *PORTFOLIO_KEY, "booked_method", "scenario"]},
        ),
        run_relationship_test(source, "cover_history", "run_id", "reserving_runs"),
    )


def audit_row_counts(
    source: Source, exceptions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run 11 row count threshold checks on the raw ledger, exception mart and run history."""

    def expect_no_rows(
        check_name: str, target: str, condition: Column
    ) -> RowCountCheck:
        return RowCountCheck(check_name, target, condition, 0, 0)

    def expect_not_null(table: str, *columns: str) -> list[RowCountCheck]:
        return [
            expect_no_rows("not_null", f"{table}.{column}", checks.is_missing(column))
            for column in columns
        ]

    staged = ledger.parse_amounts(source("claims_transactions"))
    headers = (
        source("claims_header")
        .select(*CLAIM_KEY, "report_date", F.lit(True).alias("has_header"))
        .distinct()
    )
    promotion_check = RowCountCheck(
        "at_most_one_promoted", "reserving_runs", F.col("is_promoted"), max_rows=1
    )
    date_check = expect_no_rows(
        "no_date_violations",
        "claims_transactions",
        raw_checks.has_invalid_date(settings),
    )
    duplicate_check = expect_no_rows(
        "no_duplicate_transactions", "duplicate_groups", F.lit(True)
    )
    audits = [
        (
            exceptions,
            *expect_not_null(
                "fct_data_quality_exceptions", "source_table", "rule_name"
            ),
        ),
        (
            source("reserving_runs"),
            *expect_not_null(
                "reserving_runs", "run_id", "invocation_id", "is_promoted"
            ),
            promotion_check,
        ),
        (
            source("parameter_history"),
            *expect_not_null("parameter_history", "run_id", "parameter_name"),
        ),
        (source("reserve_history"), *expect_not_null("reserve_history", "run_id")),
        (skew_aware_join(staged, headers, CLAIM_KEY, "left"), date_check),
        (checks.find_duplicate_keys(staged, ledger.DEDUP_KEY), duplicate_check),
    ]
    return union_all(checks.check_row_counts(*audit) for audit in audits)


def _single_column_keys(*columns: str) -> dict[str, list[str]]:
    return {column: [column] for column in columns}


def _combine_test_results(*results: DataFrame) -> DataFrame:
    return union_all(results).withColumn("passed", F.col("failures") == 0)
