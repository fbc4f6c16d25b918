"""Queries on the reserving run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.book import Book
from lossdev.jobs import quality
from lossdev.operators import history, reserving, stored_covers, trend
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.store import Store
from lossdev.vocabulary import PORTFOLIO_KEY


def log_run_parameters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the assumptions that a new run would log, plus the estimated trend, in long format."""
    book = Book.open(spark, folder, settings)
    assumptions = book.table("assumptions_by_group"), book.table("assumptions_global")
    return history.run_parameters(*assumptions, trend.severity_trend(book.trended))


def run_test_results(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Check each run for missing results, invalid values, duplicate keys and promotion conflicts.

    The full audit, including every count that can fail a run, is written to the store's quality area.
    """
    source = Book.open(spark, folder, settings).table
    return quality.check_history(Store.at(spark, store_root), source, settings).select(
        "run_id",
        "is_registered",
        "result_rows",
        "parameter_rows",
        "null_ultimates",
        "unknown_values",
        "promotion_conflict",
        "passed",
    )


def cover_test_results(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each run's stored cover valuations for null, duplicate, unknown, orphaned and missing values."""
    tables = map(
        Book.open(spark, folder, settings).table,
        ["reserving_runs", "cover_history", "reserve_history"],
    )
    return stored_covers.audit_covers(*tables)


def promoted_run_status(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the run used for reporting, its label and timestamp, and whether it has rows in every history table."""
    source = Book.open(spark, folder, settings).table
    return history.promoted_run_status(
        source("reserving_runs"),
        result_portfolios=source("reserve_history"),
        parameter_portfolios=source("parameter_history"),
        cover_portfolios=source("cover_history"),
    )


def run_totals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ultimate and reserve totals of every registered run, for review before promotion."""
    book = Book.open(spark, folder, settings)
    return history.run_totals(
        book.table("reserve_history"), book.table("reserving_runs")
    )


def compare_runs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each recorded run's reserves with those of the promoted run."""
    book = Book.open(spark, folder, settings)
    return history.compare_runs(book.table("reserve_history"), book.promoted)


def compare_run_parameters(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the assumptions that differ between each recorded run and the promoted run."""
    book = Book.open(spark, folder, settings)
    return history.compare_parameters(book.table("parameter_history"), book.promoted)


def replay_promoted_run(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the promoted run's assumptions to current data to separate the effects of data and assumption changes."""
    book = Book.open(spark, folder, settings)
    logged_basis = history.logged_basis(
        book.basis, book.table("parameter_history"), book.promoted
    )
    bases = history.union_bases(book.basis, logged_basis)
    extra_keys = ["is_replay"]
    context = reserving.build_reserving_context(
        book.cohorts, bases, book.on_level, settings, extra_keys
    )
    priced = reserving.with_a_priori(context, settings, extra_keys)
    return history.replay_effects(priced, book.table("reserve_history"), book.promoted)


def breakeven_shock(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inflation shock that exhausts the cover for each recorded run, portfolio and method."""
    shock = F.col("breakeven_shock").alias("inflation_shock")
    covers = Book.open(spark, folder, settings).recorded_covers
    return covers.select(
        "run_id",
        *PORTFOLIO_KEY,
        "method",
        "booked_reserve",
        "exhaustion",
        "outcome",
        shock
    )
