"""Record and promote reserving runs.

Each run writes to its own partition of each history table, and the registry is written last. An interrupted run is
therefore never registered, and a retry overwrites its partitions instead of appending to them.
"""

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.book import Book
from lossdev.jobs.quality import report
from lossdev.operators import cover, history, reserving, trend
from lossdev.operators.relational import create_literal_df, union_all
from lossdev.session import run_concurrently
from lossdev.sources.layout import HISTORY, store_source
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.sources.tables import Source, conform_to_schema
from lossdev.vocabulary import ASSUMED, ESTIMATED

LOG = logging.getLogger(__name__)

REGISTRY_TABLE = "reserving_runs"
IMPORTED = "imported"
TREND_CHOICES = {
    "assumed": [ASSUMED],
    "estimated": [ESTIMATED],
    "both": [ASSUMED, ESTIMATED],
}


def import_history(store: Store, source: Source) -> None:
    """Initialise a store's run history from externally recorded runs.

    Raises:
        ValueError: The store already has a registry.
    """
    area = store.area(HISTORY)
    if area.exists(REGISTRY_TABLE):
        raise ValueError(f"{area.folder.path} already holds a run history")
    area.write_all(
        {table: source(table) for table in ("parameter_history", "reserve_history")},
        IMPORTED,
    )
    area.write(REGISTRY_TABLE, source(REGISTRY_TABLE))


def record_runs(
    store: Store,
    book: Book,
    trend_source: str = "assumed",
    trend_value: float | None = None,
    label: str | None = None,
    now: datetime | None = None,
) -> list[str]:
    """Compute reserves and cover valuations, register one unpromoted run per trend source, and return the run IDs.

    Runs that are already registered are skipped.

    Args:
        trend_source: ``assumed``, ``estimated`` or ``both`` (case-insensitive).
        trend_value: Overrides the loss trend in the assumptions table for the assumed run.
        now: Timezone-aware run timestamp, used to generate the run IDs.
    """
    if trend_source.lower() not in TREND_CHOICES:
        raise ValueError(
            f"trend_source must be one of {', '.join(TREND_CHOICES)}, not {trend_source!r}"
        )
    now = now or datetime.now(timezone.utc)
    runs = {
        history.run_id(now, source): source
        for source in TREND_CHOICES[trend_source.lower()]
    }
    registry_df = store_source(store)(REGISTRY_TABLE)
    registered_ids = {
        row.run_id for row in registry_df.filter(F.col("run_id").isin(*runs)).collect()
    }
    pending_runs = {
        run_id: source
        for run_id, source in runs.items()
        if run_id not in registered_ids
    }
    if pending_runs:
        with temporary_copy(
            store.spark, trend.with_estimated_trend(book.context)
        ) as context:
            jobs = [
                partial(_write_run_results, store, book, context, *run, trend_value)
                for run in pending_runs.items()
            ]
            run_concurrently(store.spark, jobs)
        run_metadata = {
            "invocation_id": history.invocation_id(now),
            "run_timestamp": now,
            "label": label,
            "is_promoted": False,
        }
        entries = [
            {"run_id": run_id, "trend_source": source, **run_metadata}
            for run_id, source in pending_runs.items()
        ]
        new_runs_df = conform_to_schema(
            create_literal_df(store.spark, *entries), REGISTRY_TABLE
        )
        store.area(HISTORY).write(
            REGISTRY_TABLE, registry_df.unionByName(new_runs_df).coalesce(1)
        )
    LOG.info("recorded as %s", ", ".join(runs))
    return list(runs)


def promote_run(store: Store, run_id: str) -> None:
    """Promote a run and demote all others. The registry is overwritten atomically and run results are unchanged.

    Raises:
        LookupError: The run is not registered, or has no stored results or parameters.
    """
    source = store_source(store)
    is_target_run = F.col("run_id") == run_id
    for table in (REGISTRY_TABLE, "reserve_history", "parameter_history"):
        if source(table).filter(is_target_run).isEmpty():
            raise LookupError(f"cannot promote {run_id}: it has no rows in {table}")
    registry_df = source(REGISTRY_TABLE)
    if not registry_df.filter(F.col("is_promoted") != is_target_run).isEmpty():
        store.area(HISTORY).write(
            REGISTRY_TABLE, registry_df.withColumn("is_promoted", is_target_run)
        )


def get_latest_complete_run(source: Source) -> str | None:
    """Return the ID of the latest registered run that has both results and parameters."""
    complete_runs_df = source(REGISTRY_TABLE)
    for table in ("reserve_history", "parameter_history"):
        complete_runs_df = complete_runs_df.join(
            source(table).select("run_id").distinct(), "run_id", "left_semi"
        )
    return complete_runs_df.agg(
        F.max(F.struct("run_timestamp", "run_id"))["run_id"]
    ).first()[0]


def get_registry_with_row_counts(source: Source) -> DataFrame:
    """Return the registry with per-run row counts for each history table."""
    tables = {
        "result_rows": "reserve_history",
        "cover_rows": "cover_history",
        "parameter_rows": "parameter_history",
    }
    counts_df = union_all(
        history.count_rows_per_run(source(table), name)
        for name, table in tables.items()
    )
    run_counts_df = counts_df.groupBy("run_id").agg(
        *[F.sum(name).alias(name) for name in tables]
    )
    return (
        source(REGISTRY_TABLE)
        .join(run_counts_df, "run_id", "left")
        .fillna(0, list(tables))
    )


def _write_run_results(
    store: Store,
    book: Book,
    context: DataFrame,
    run_id: str,
    trend_source: str,
    trend_value: float | None,
) -> None:
    """Write a run's reserves, cover valuations and parameters, and report any projection or valuation gaps."""
    trend_override = trend_value if trend_source == ASSUMED else None
    run_book = book.using(
        context=context.withColumn(
            "loss_trend", _loss_trend(trend_source, trend_override)
        )
    )
    parameters_df = history.run_parameters(
        book.table("assumptions_by_group"),
        book.table("assumptions_global"),
        trend.severity_trend(context),
        trend_override,
    )
    results_df = reserving.reserve_results(run_book.projected).withColumn(
        "exact_paid_to_date", F.col("paid_to_date")
    )
    history_tables = {
        "reserve_history": results_df,
        "cover_history": cover.cover_valuation(run_book.covers),
        "parameter_history": parameters_df,
    }
    gap_tables = {
        "projection_gaps": reserving.projection_gaps(run_book.projected),
        "cover_gaps": cover.cover_gaps(run_book.covers),
    }
    run_cols = {"run_id": F.lit(run_id)}
    write = store.area(HISTORY).write
    write_jobs = [
        partial(
            write, table, conform_to_schema(df.withColumns(run_cols), table), run_id
        )
        for table, df in history_tables.items()
    ]
    report_jobs = [
        partial(report, store, table, df.withColumns(run_cols), part=run_id)
        for table, df in gap_tables.items()
    ]
    run_concurrently(store.spark, write_jobs + report_jobs)


def _loss_trend(trend_source: str, trend_override: float | None) -> Column:
    if trend_source == ESTIMATED:
        return F.col("estimated_trend")
    return (
        F.col("loss_trend") if trend_override is None else F.lit(float(trend_override))
    )
