"""Year-end close job: ingest CSV files, then record and validate a reserving run."""

import hashlib
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev import schemas
from lossdev.book import Book
from lossdev.jobs import landing, quality, runs, warehouse
from lossdev.operators import history
from lossdev.operators.relational import create_literal_df, union_all
from lossdev.operators.reserving import portfolio_totals
from lossdev.session import run_concurrently
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import HISTORY, store_source
from lossdev.sources.store import Store
from lossdev.vocabulary import ASSUMED

CLOSES_SCHEMA = "valuation_date date, label string, started_at timestamp, inputs string"


def year_end_close(
    store: Store,
    folder: str,
    valuation_date: date,
    label: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the year-end close and return the recorded run's totals per portfolio.

    Lands the extract, builds the warehouse and records a reserving run, with quality checks after each stage. Each
    stage reads the stored output of earlier ones. Check failures are logged and written to the quality area, but do
    not fail the job. Promoting the run is a separate, manual step.

    The job is idempotent per valuation date and label: a rerun does not record a second run.

    Raises:
        ValueError: This close already recorded a run from different files or settings. The store is unchanged.
    """
    settings = replace(settings, valuation_date=valuation_date)
    started_at = _get_or_create_start_time(
        store, valuation_date, label, _fingerprint_inputs(store.spark, folder, settings)
    )
    source = store_source(store)
    loaders = (landing.land_extract, partial(landing.load_assumptions, set_aside=True))
    run_concurrently(
        store.spark, [partial(loader, store, folder) for loader in loaders]
    )
    quality.validate_extract(store, source, settings)
    warehouse.build_warehouse(store, source, settings)
    quality.check_warehouse(store, source, settings)
    (run_id,) = runs.record_runs(
        store, Book.from_marts(source, settings), "assumed", label=label, now=started_at
    )
    checks = (partial(quality.check_history, settings=settings), quality.check_covers)
    run_concurrently(store.spark, [partial(check, store, source) for check in checks])
    reserves_df = source("reserve_history").filter(F.col("run_id") == run_id)
    totals_df = portfolio_totals(
        reserves_df.withColumn("paid_to_date", F.col("exact_paid_to_date"))
    )
    return totals_df.withColumn(
        "paid_to_date", F.col("paid_to_date").cast(schemas.MONEY_TOTAL)
    )


def _fingerprint_inputs(spark: SparkSession, folder: str, settings: Settings) -> str:
    """Hash the settings and every line of the input files. The result is independent of line order."""
    line_hashes_df = union_all(
        spark.read.text(f"{folder}/{table}.csv").select(
            F.xxhash64(F.lit(table), "value").alias("digest")
        )
        for table in [*schemas.EXTRACT_SCHEMAS, *schemas.ASSUMPTION_SCHEMAS]
    )
    return _digest(
        (
            line_hashes_df.agg(F.sum(F.col("digest").cast("decimal(38)"))).first()[0],
            settings,
        )
    )


def _get_or_create_start_time(
    store: Store, valuation_date: date, label: str | None, fingerprint: str
) -> datetime:
    """Return the time this close first started, persisting it so that a restart derives the same run id.

    The inputs may change until the run is registered, for example to replace an unreadable file.
    """
    history_area = store.area(HISTORY)
    partition = f"{valuation_date}-{_digest(label)}"
    started_at = datetime.now(timezone.utc)
    stored_fingerprint = None
    if path := history_area.part("closes", partition):
        stored_df = store.spark.read.schema(CLOSES_SCHEMA).parquet(path)
        epoch_seconds, stored_fingerprint = stored_df.select(
            F.unix_seconds("started_at"), "inputs"
        ).first()
        started_at = datetime.fromtimestamp(epoch_seconds, timezone.utc)
    if fingerprint != stored_fingerprint:
        run = history.Run(history.run_id(started_at, ASSUMED))
        if (
            not store_source(store)(runs.REGISTRY_TABLE)
            .filter(run.owns_row())
            .isEmpty()
        ):
            raise ValueError(
                f"this close was recorded as {run.run_id} from other inputs; give these a new label"
            )
        record = {
            "valuation_date": valuation_date,
            "label": F.lit(label).cast("string"),
            "started_at": started_at,
        }
        history_area.write(
            "closes",
            create_literal_df(store.spark, {**record, "inputs": fingerprint}),
            partition,
        )
    return started_at


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
