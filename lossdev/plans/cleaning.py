"""Queries that parse, clean and validate the raw extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.book import Book
from lossdev.operators import exceptions, headers, ledger, reconciliation, snapshot
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store


def parse_amounts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every ledger row with its raw amount and, if that is a plain number, its parsed amount."""
    return Book.open(spark, folder, settings).staged.select(*ledger.STAGED_COLUMNS)


def median_report_lag(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the median days from accident to report, per rating group and per portfolio."""
    return headers.median_report_lag(
        Book.open(spark, folder, settings).table("claims_header")
    )


def clean_headers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one header per claim, with missing groups defaulted, missing report dates imputed and both flagged."""
    return Book.open(spark, folder, settings).claims


def flag_transactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every ledger row with a flag for each of the five exclusion rules."""
    flagged = Book.open(spark, folder, settings).flagged
    return flagged.select(
        *ledger.STAGED_COLUMNS,
        F.col("dedup_rank").cast("int"),
        *ledger.RULE_FLAGS.values(),
        "is_valid",
    )


def quarantine_transactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rejected ledger rows with their primary rejection reason and the full list of reasons."""
    return Book.open(spark, folder, settings).quarantine


def exception_log(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every record excluded or repaired during cleaning, with a human-readable reason."""
    return Book.open(spark, folder, settings).exceptions


def exception_summary(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count data quality exceptions by table and by rule."""
    return exceptions.exception_summary(Book.open(spark, folder, settings).exceptions)


def ledger_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each portfolio's ledger row counts and payments from the raw extract to the reserving inputs."""
    book = Book.open(spark, folder, settings)
    yearly_totals = materialise(
        reconciliation.ledger_by_year(book.staged, book.dated_claims, settings)
    )
    return reconciliation.ledger_reconciliation(
        yearly_totals, book.table("assumptions_by_group"), settings
    )


def imputation_side_effects(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return otherwise valid transactions quarantined only because their claim's report date was imputed."""
    book = Book.open(spark, folder, settings)
    imputed_claims = materialise(book.dated_claims.filter("report_date_was_imputed"))
    return reconciliation.imputation_side_effects(book.staged, imputed_claims, settings)


def snapshot_as_of(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    as_of: date = date(2023, 12, 31),
    store_root: str | None = None,
) -> DataFrame:
    """Write a snapshot of the headers and transactions at ``as_of`` to a store, and return the headers."""
    book = Book.open(spark, folder, settings)
    snapshot_tables = snapshot.snapshot_as_of(
        book.table("claims_header"), book.table("claims_transactions"), as_of
    )
    area = Store.at(spark, store_root).area(f"as_of_{as_of}")
    area.write_all(
        {
            "claims_header": snapshot_tables.headers,
            "claims_transactions": snapshot_tables.ledger,
        }
    )
    return area.read_as_written("claims_header").drop("received_at")
