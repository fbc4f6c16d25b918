"""Data quality queries and evaluation of the quality checks themselves."""

from pyspark.sql import DataFrame, SparkSession

from lossdev.book import Book
from lossdev.jobs import drills, quality, warehouse
from lossdev.operators import ledger, outliers, raw_checks, warehouse_tests
from lossdev.operators.defects import DEFAULT_RATES, DefectRates
from lossdev.operators.skew import Crowding, skew_aware_join
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import label_source, store_source
from lossdev.sources.scratch import materialise, new_scratch_path
from lossdev.sources.store import Store
from lossdev.vocabulary import CLAIM_KEY


def validate_raw_extract(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Count the records that fail each ingestion check and write the flagged keys to the store's quality area."""
    return quality.validate_extract(
        Store.at(spark, store_root), Book.open(spark, folder, settings).table, settings
    )


def raw_flagged_keys(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every record flagged by an ingestion check."""
    return raw_checks.findings(Book.open(spark, folder, settings).table, settings).drop(
        "unexpected_count"
    )


def duplicate_groups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each group of duplicate ledger rows with all its transaction ids."""
    return ledger.duplicate_groups(Book.open(spark, folder, settings).staged)


def duplicate_members(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per member of each duplicate group, which scales to groups of any size."""
    return ledger.duplicate_members(Book.open(spark, folder, settings).staged)


def audit_tables(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check row count bounds and required fields in the raw ledger, the exception mart and the run history."""
    book = Book.open(spark, folder, settings)
    return warehouse_tests.audit_row_counts(book.table, book.exceptions, settings)


def warehouse_test_results(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Build the marts, then test them and the staged tables for nulls, duplicates, invalid values and orphaned keys."""
    store = Store.at(spark, store_root)
    inputs = Book.open(spark, folder, settings).table
    warehouse.build_warehouse(store, inputs, settings)
    return quality.check_warehouse(store, store_source(store, inputs), settings)


def assumption_test_results(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test the assumption and staff tables for invalid keys, missing assumptions and unknown codes."""
    return warehouse_tests.assumption_tests(
        Book.open(spark, folder, settings).table, settings
    )


def inject_defects(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    seed: int = drills.DEFAULT_SEED,
    rates: DefectRates = DEFAULT_RATES,
    target: str | None = None,
    gzip: bool = True,
) -> DataFrame:
    """Write a corrupted copy of the cleaned data as CSV under ``target`` and return the defect log."""
    book = Book.open(spark, folder, settings)
    return drills.inject_defects(
        book, target or new_scratch_path(spark, "drill"), seed, rates, gzip
    )


def score_checks(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    seed: int = drills.DEFAULT_SEED,
    rates: DefectRates = DEFAULT_RATES,
) -> DataFrame:
    """Compute recall and precision of the ingestion checks on injected defects."""
    return drills.score_checks(Book.open(spark, folder, settings), seed, rates)


def payment_log_zscore(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the z-score of each payment's log amount within its portfolio and rating group."""
    columns = [
        "transaction_id",
        "claim_id",
        "portfolio_id",
        "rating_group",
        "amount_numeric",
        "log_z",
        "is_outlier",
    ]
    book = Book.open(spark, folder, settings)
    return _score_against_baselines(book, book.staged).select(*columns)


def zscore_threshold_sweep(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recall and precision of the outlier check on audited payments at z-score thresholds from 1 to 5."""
    audits = label_source(spark, folder)("payment_audits").select(
        "transaction_id", "issue_type"
    )
    book = Book.open(spark, folder, settings)
    payments = (
        book.table("claims_transactions")
        .filter(ledger.is_payment())
        .drop("transaction_date", "received_at")
    )
    audited = skew_aware_join(payments, audits, ["transaction_id"]).distinct()
    return outliers.threshold_sweep(
        _score_against_baselines(book, ledger.parse_amounts(audited))
    )


def payment_vs_claim_median(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each valid payment with the median payment of its claim."""
    payments = Book.open(spark, folder, settings).valid.filter(ledger.is_payment())
    return outliers.compare_to_claim_median(
        materialise(payments.select("transaction_id", "claim_id", "amount"))
    )


def payment_vs_case_reserve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each valid payment with its claim's latest case reserve before the payment date."""
    valid_df = Book.open(spark, folder, settings).valid.select(*ledger.MOVEMENT_COLUMNS)
    return outliers.compare_to_case_reserve(materialise(valid_df))


def _score_against_baselines(book: Book, staged: DataFrame) -> DataFrame:
    """Score the payments in ``staged`` against baselines computed from all payments in the book."""
    headers = outliers.select_raw_groups(book.table("claims_header"))
    claim_skew = Crowding.measure(book.staged, CLAIM_KEY)
    claims = outliers.with_baselines(
        headers, outliers.payment_baselines(book.staged, headers)
    )
    return outliers.score_payments(staged, claims, book.settings, claim_skew)
