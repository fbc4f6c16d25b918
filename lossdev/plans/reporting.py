"""Queries for reports and dashboards."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lossdev.book import Book
from lossdev.jobs import dashboard, warehouse
from lossdev.operators import (
    claim_reports,
    claims,
    durations,
    ledger,
    run_reports,
    slices,
    stored_covers,
)
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import read_dimensions, store_source
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store
from lossdev.vocabulary import BORNHUETTER_FERGUSON, GROUP_KEY


def dashboard_refresh(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Build the marts, publish them with the run history as one dataset, and return headline metrics per portfolio."""
    store = Store.at(spark, store_root)
    inputs = Book.open(spark, folder, settings).table
    warehouse.build_warehouse(store, inputs, settings)
    dashboard.publish_report(
        store,
        store_source(store, inputs),
        settings,
        ["parameter_history", "reserve_history"],
    )
    return dashboard.get_headline_metrics(store, settings)


def booked_position(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    method: str = BORNHUETTER_FERGUSON,
) -> DataFrame:
    """Return the promoted run's booked ultimate, reserve and ratios by cohort, group, year and portfolio."""
    book = Book.open(spark, folder, settings)
    results = book.table("reserve_history")
    assumptions = book.table("assumptions_by_group")
    return run_reports.booked_position(
        results, book.promoted, book.premium_rates, assumptions, method, settings
    )


def method_comparison(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the promoted run's three reserving methods, using their spread as an indicator of uncertainty."""
    book = Book.open(spark, folder, settings)
    return run_reports.method_comparison(book.table("reserve_history"), book.promoted)


def stress_impact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the increase in the promoted run's reserves under the stress scenario."""
    book = Book.open(spark, folder, settings)
    return run_reports.stress_impact(book.table("reserve_history"), book.promoted)


def payout_pattern(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of the promoted run's ultimate that has been paid at each development age."""
    book = Book.open(spark, folder, settings)
    return run_reports.payout_pattern(
        book.triangle, book.table("reserve_history"), book.promoted
    )


def cover_summary(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    method: str = BORNHUETTER_FERGUSON,
) -> DataFrame:
    """Return each portfolio's cover terms, recovery and breakeven inflation on the promoted run's booked basis."""
    book = Book.open(spark, folder, settings)
    return run_reports.cover_summary(book.recorded_covers, book.promoted, method)


def stored_cover_report(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the promoted run's stored covers and whether the stress result is below, within or above each layer."""
    book = Book.open(spark, folder, settings)
    return stored_covers.cover_report(book.table("cover_history"), book.promoted)


def claim_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute claim count, average cost, closure rate and handling times per cohort, group and portfolio."""
    book = Book.open(spark, folder, settings).cleaned_once()
    return claim_reports.claim_kpis(book.claims, book.payments, settings)


def open_claim_aging(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise open claims by months since the report date."""
    return claim_reports.open_claim_aging(
        Book.open(spark, folder, settings).claims, settings
    )


def handler_workload(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate claim counts and amounts per handler, ranked by descending workload within each portfolio."""
    book = Book.open(spark, folder, settings).cleaned_once()
    assigned_claims = claims.with_claim_totals(
        book.with_handlers(book.claims), book.payments, with_case_reserve=False
    )
    return claim_reports.handler_workload(
        assigned_claims, book.table("claims_handlers")
    )


def role_scoped_claims(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise row-level access per user: handlers see their own claims, oversight roles their whole portfolio."""
    book = Book.open(spark, folder, settings)
    entries = ledger.valid_entries(book.staged, book.dated_claims, settings)
    assigned_claims = claims.with_claim_totals(
        book.with_handlers(book.claim_cohorts), entries, with_case_reserve=False
    )
    return claim_reports.summarise_access_scopes(
        assigned_claims, book.table("claims_handlers")
    )


def largest_claims(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return each portfolio's highest-cost claims and their share of their cohort's payments."""
    book = Book.open(spark, folder, settings)
    return claim_reports.largest_claims(
        materialise(claims.with_claim_totals(book.claim_cohorts, book.valid)), top
    )


def star_slice(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate claims and payments across portfolios by rating group, maturity and calendar month, quarter and year."""
    book = Book.open(spark, folder, settings)
    return slices.star_slice(book.dated_claims, book.payments, settings=settings)


def handler_payments(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (*GROUP_KEY, "handler_id", "handler_name"),
    where: str = "true",
) -> DataFrame:
    """Aggregate payments per calendar period and handler. ``by`` and ``where`` group and filter on any claim attribute."""
    book = Book.open(spark, folder, settings).cleaned_once()
    payment_totals = slices.payment_slice(
        book.payments, book.with_handlers(book.claims), by, where
    )
    keys = [
        name
        for name in [*by, "grain", *slices.CALENDAR_PARTS]
        if name != "handler_name"
    ]
    return payment_totals.select(*keys, *payment_totals.drop(*keys).columns)


def reserve_slice(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    grains: Mapping[str, Sequence[str]] = slices.RESERVE_GRAINS,
    where: str = "true",
) -> DataFrame:
    """Aggregate stored reserves across portfolios by run, group, maturity and age, and by label if dimensions exist."""
    source = Book.open(spark, folder, settings).table
    dimensions = read_dimensions(Store(spark, folder))
    tables = source("reserve_history"), source("reserving_runs")
    return slices.reserve_slice(
        *tables, grains, where, dimensions.get("dim_rating_group"), settings
    )


def duration_distribution(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact quartiles, mean and range of claim settlement times."""
    return durations.duration_distribution(
        durations.duration_counts(Book.open(spark, folder, settings).durations)
    )


def duration_density(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate smoothed densities of settlement time and open claim age."""
    return durations.duration_density(
        durations.duration_counts(Book.open(spark, folder, settings).durations)
    )


def settlement_time_fit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a Weibull distribution to each group's settlement times, treating open claims as right-censored."""
    return durations.settlement_time_fit(
        durations.duration_counts(Book.open(spark, folder, settings).durations)
    )


def approx_payment_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate payment quantiles across portfolios, for setting large-loss and plausibility thresholds."""
    return claim_reports.payment_quantiles(Book.open(spark, folder, settings).payments)


def approx_active_claims(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the approximate distinct count of claims with ledger activity per month, per year and overall."""
    return claim_reports.active_claims(
        Book.open(spark, folder, settings).table("claims_transactions"), settings
    )
