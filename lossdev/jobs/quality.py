"""Run data quality checks, store the results and log failures. Failed checks do not stop the pipeline."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.operators import history, raw_checks, stored_covers, warehouse_tests
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import QUALITY
from lossdev.sources.store import DEFAULT_PARTITION, Store
from lossdev.sources.tables import Source

LOG = logging.getLogger(__name__)


def report(
    store: Store,
    table: str,
    rows: DataFrame,
    is_finding: Column | None = None,
    part: str = DEFAULT_PARTITION,
) -> DataFrame:
    """Write results to the quality area, log a warning if there are findings, and return the stored results."""
    path = store.area(QUALITY).write(table, rows, part)
    stored_df = store.spark.read.schema(rows.schema).parquet(path)
    if finding_count := (
        stored_df if is_finding is None else stored_df.filter(is_finding)
    ).count():
        LOG.warning("%s: %d findings, all stored in %s", table, finding_count, path)
    return stored_df


def record_metrics(store: Store, table: str, metrics_df: DataFrame) -> None:
    """Write a single row of metrics to the quality area and log it."""
    area = store.area(QUALITY)
    path = area.write(table, metrics_df)
    LOG.info(
        "%s: %s (stored in %s)",
        table,
        _format_finding(area.read(table).first().asDict()),
        path,
    )


def validate_extract(
    store: Store, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the ingestion checks, store every flagged key for follow-up, and return one row per check."""
    area = store.area(QUALITY)
    area.write("raw_flagged_keys", raw_checks.findings(source, settings))
    return report(
        store,
        "raw_checks",
        raw_checks.summarise_findings(area.read("raw_flagged_keys")),
        ~F.col("success"),
    )


def check_warehouse(
    store: Store, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the staging tables and marts, and return one row per test."""
    return report(
        store,
        "warehouse_tests",
        warehouse_tests.warehouse_tests(source, settings),
        ~F.col("passed"),
    )


def check_history(
    store: Store, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the recorded runs and return one row per run."""
    tables = map(source, ["reserving_runs", "parameter_history", "reserve_history"])
    return report(
        store, "run_tests", history.audit_runs(*tables, settings), ~F.col("passed")
    )


def check_covers(store: Store, source: Source) -> DataFrame:
    """Validate the recorded cover valuations, store the results per run, and return one row per test."""
    tables = map(source, ["reserving_runs", "cover_history", "reserve_history"])
    report(
        store,
        "cover_tests_by_run",
        stored_covers.audit_covers(*tables),
        ~F.col("passed"),
    )
    return report(
        store, "cover_tests", warehouse_tests.cover_tests(source), ~F.col("passed")
    )


def _format_finding(finding: Mapping[str, object]) -> str:
    return " ".join(f"{name}={value}" for name, value in finding.items())
