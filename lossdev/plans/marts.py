"""Queries for the star schema's fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession

from lossdev.book import Book
from lossdev.jobs import warehouse
from lossdev.operators import claims, ledger, statement_of_account
from lossdev.operators.durations import SETTLED, STILL_OPEN
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import store_source
from lossdev.sources.store import Store
from lossdev.vocabulary import GROUP_KEY


def build_warehouse(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Write the six marts and the quarantine table to a store, and return the marts' control totals."""
    store = Store.at(spark, store_root)
    warehouse.build_warehouse(store, Book.open(spark, folder, settings).table, settings)
    return warehouse.compute_control_totals(store_source(store))


def transaction_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid ledger rows with their portfolio, rating group and accident year."""
    return Book.open(spark, folder, settings).valid.select(*ledger.fact_columns())


def claim_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per claim with its paid total, case reserve, age and handler."""
    return Book.open(spark, folder, settings).claim_fact


def claim_statement(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each claim's valid payments and estimates in order, with the running paid total and case reserve."""
    book = Book.open(spark, folder, settings)
    entries = book.valid.select("portfolio_id", *ledger.MOVEMENT_COLUMNS)
    return statement_of_account.claim_statement(entries, book.hot_spots.claims)


def premium_rate_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return joined and cleaned premiums and rate changes, with the cumulative rate index."""
    return Book.open(spark, folder, settings).premium_rates


def assign_handlers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a handler to each claim, excluding claims whose rating group has no handlers."""
    book = Book.open(spark, folder, settings)
    assigned_claims = book.with_handlers(book.claim_cohorts)
    return assigned_claims.dropna(subset=["handler_id"]).select(
        "claim_id", *GROUP_KEY, "handler_id", "pool_size"
    )


def claim_durations(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days to settlement for each closed claim and days open for each open claim."""
    return Book.open(spark, folder, settings).durations.select(
        "claim_id", *GROUP_KEY, "status", SETTLED, STILL_OPEN
    )


def accident_year_dim(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each portfolio's accident years, flagging those that have reached the final development age."""
    return claims.accident_year_dim(
        Book.open(spark, folder, settings).table("claims_header"), settings
    )


def date_dim(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a date dimension covering the full calendar years spanned by the warehouse's business dates.

    Only ledger rows outside the accident year range can extend it, so only those rows need validating.
    """
    book = Book.open(spark, folder, settings)
    out_of_range_rows = claims.find_rows_outside_accident_years(
        book.staged, book.table("claims_header")
    )
    return claims.date_dim(
        book.claims,
        ledger.filter_passing_rows(
            ledger.flag_entry_rules(out_of_range_rows, book.claims, settings)
        ),
    )
