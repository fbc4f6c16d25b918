"""Evaluate the ingestion checks by injecting defects into clean data and measuring how many are detected."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lossdev import schemas
from lossdev.book import Book
from lossdev.jobs.landing import export_csv
from lossdev.operators import defects, headers, ledger, raw_checks
from lossdev.operators.defects import DEFAULT_RATES, DefectRates
from lossdev.session import run_concurrently
from lossdev.sources.csv_files import write_csv
from lossdev.sources.scratch import materialise
from lossdev.sources.tables import Source, conform_to_schema

DEFAULT_SEED = 42


def corrupt_book(
    book: Book, seed: int = DEFAULT_SEED, rates: DefectRates = DEFAULT_RATES
) -> dict[str, DataFrame]:
    """Inject defects into the book's cleaned data and return the four raw tables with defect log columns added."""
    claims_df = materialise(headers.clean_headers(book.table("claims_header")))
    required_cols = [*schemas.get_column_names("claims_transactions"), "portfolio_id"]
    valid_df = materialise(
        ledger.valid_transactions(book.staged, claims_df, book.settings).select(
            *required_cols
        )
    )
    tasks = {
        "claims_header": partial(
            materialise, defects.corrupt_headers(claims_df, seed, rates)
        ),
        "claims_transactions": partial(
            defects.corrupt_ledger, valid_df, claims_df, seed, rates, book.settings
        ),
        "earned_premium": partial(
            materialise, defects.corrupt_premium(book.repaired_premium, seed)
        ),
        "rate_changes": partial(
            materialise, defects.corrupt_rates(book.repaired_premium, seed)
        ),
    }
    return dict(zip(tasks, run_concurrently(claims_df.sparkSession, tasks.values())))


def inject_defects(
    book: Book,
    folder: str,
    seed: int = DEFAULT_SEED,
    rates: DefectRates = DEFAULT_RATES,
    gzip: bool = True,
) -> DataFrame:
    """Write a corrupted extract to ``<folder>/extract`` and its defect log to ``<folder>/answer_key``; return the log.

    Args:
        gzip: Compress the extract's CSV files. The defect log is never compressed.
    """
    corrupted = corrupt_book(book, seed, rates)
    defect_log_df = defects.build_defect_log(corrupted)
    spark = defect_log_df.sparkSession
    write_extract = partial(
        export_csv,
        spark,
        _source_without_defect_log(corrupted),
        schemas.EXTRACT_SCHEMAS,
        f"{folder}/extract",
        gzip,
    )
    run_concurrently(
        spark,
        [
            write_extract,
            partial(write_csv, defect_log_df, f"{folder}/answer_key/issue_log.csv"),
        ],
    )
    return defect_log_df


def score_checks(
    book: Book, seed: int = DEFAULT_SEED, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Compute each targeted check's recall and precision on injected defects. The checks cannot read the defect log."""
    corrupted = corrupt_book(book, seed, rates)
    return raw_checks.score(
        raw_checks.findings(_source_without_defect_log(corrupted), book.settings),
        defects.build_defect_log(corrupted),
    )


def _source_without_defect_log(corrupted: Mapping[str, DataFrame]) -> Source:
    return lambda table: conform_to_schema(corrupted[table], table)
