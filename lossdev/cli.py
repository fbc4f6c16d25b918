"""Run the claims and reserving jobs from a shell or a scheduler."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.book import Book
from lossdev.jobs import (
    close,
    dashboard,
    landing,
    merge,
    quality,
    retention,
    runs,
    warehouse,
)
from lossdev.plans.catalogue import QUERIES
from lossdev.session import build_session
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import QUALITY, store_source, valuation_source
from lossdev.sources.store import Store
from lossdev.streaming import cleaning, monitoring, positions
from lossdev.streaming.feeds import Feed

LOG = logging.getLogger(__name__)
MAX_DISPLAY_ROWS = 50

# Streaming jobs keyed by output table, as (start function, table reader) pairs.
STREAMS = {
    "valid": (cleaning.start_cleaning, cleaning.valid_transactions),
    "quality": (
        monitoring.start_quality_monitor,
        lambda store: monitoring.weekly_quality(store).current(),
    ),
    "positions": (
        positions.start_claim_positions,
        lambda store: positions.claim_positions(store).current(),
    ),
    "triangle": (
        positions.start_paid_triangle,
        lambda store: positions.triangle_cells(store).current(),
    ),
}

Command = Callable[[Store, Settings, Namespace], DataFrame]


def _land(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Replace the landing tables with the CSV extract in a folder."""
    landing.land_extract(store, args.folder)
    return landing.profile_landing_tables(store)


def _load_assumptions(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Replace the assumption and staff tables with the CSV files in a folder."""
    landing.load_assumptions(store, args.folder)
    return landing.build_assumption_sheet(store_source(store))


def _load_dimensions(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Replace the rating group and development age dimensions with the CSV files in a folder."""
    landing.load_dimensions(store, args.folder)
    return store.area(QUALITY).read("dimension_tests")


def _load_labels(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Replace the claim outcomes and payment audits with the CSV files in a folder."""
    landing.load_answer_key(store, args.folder)
    return landing.read_answer_key(store)


def _validate(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Run the ingestion checks on the landed extract."""
    return quality.validate_extract(store, store_source(store), settings)


def _build(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Rebuild the marts and the quarantine from the landed extract."""
    warehouse.build_warehouse(store, store_source(store), settings)
    return warehouse.compute_control_totals(store_source(store))


def _test(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Test the landed tables and the marts."""
    return quality.check_warehouse(store, valuation_source(store, settings), settings)


def _reserve(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Compute reserves and covers from the marts, and record them as unpromoted runs."""
    book = Book.from_marts(valuation_source(store, settings), settings)
    runs.record_runs(
        store, book, args.trend_source, args.trend_value, args.label, args.clock
    )
    return runs.get_registry_with_row_counts(store_source(store))


def _promote(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Make one recorded run the one that reports show."""
    runs.promote_run(store, args.run_id)
    return store_source(store)("reserving_runs")


def _publish(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Replace the report dataset with the current marts and run history."""
    dashboard.publish_report(store, valuation_source(store, settings), settings)
    return dashboard.get_headline_metrics(store, settings)


def _close(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Go from the CSV files in a folder to a recorded and tested run."""
    return close.year_end_close(
        store, args.folder, settings.valuation_date, args.label, settings
    )


def _purge(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Remove long-closed claims from the landing tables."""
    return retention.purge_expired(store, args.years, settings)


def _merge(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Bring the claim table up to date with the landed rows received since a given time, or start it."""
    source = store_source(store)
    if merge.claim_table(store).next_number():
        is_new = F.col("received_at") >= args.since
        incremental_dfs = [
            source(table).filter(is_new)
            for table in ("claims_header", "claims_transactions")
        ]
        merge.merge_claims(store, source, *incremental_dfs, settings)
    else:
        merge.init_claim_table(store, source, settings)
    return merge.read_merged_claims(store).groupBy("merge_action").count()


def _stream(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Keep a table current from the ledger files that arrive in a folder, judged against the marts' claims."""
    start_stream, read_table = STREAMS[args.table]
    feed = Feed(args.folder, args.files_per_batch, args.interval)
    start_stream(
        store, feed, valuation_source(store, settings)("fct_claim"), settings
    ).awaitTermination()
    return read_table(store)


def _query(store: Store, settings: Settings, args: Namespace) -> DataFrame:
    """Run a ready-made query on a store or on a folder of Parquet tables."""
    return QUERIES[args.name](store.spark, store.folder.path, settings)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if the job rejected its input, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lossdev").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    try:
        _run_command(spark, args)
    except (AnalysisException, LookupError, ValueError) as exc:
        LOG.error("%s", exc)
        return 1
    finally:
        if owns_session:
            spark.stop()
    return 0


def _run_command(spark: SparkSession, args: Namespace) -> None:
    settings = Settings(args.valuation_date, args.first_year, args.final_age_months)
    result_df = args.command(Store(spark, args.store), settings, args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lossdev", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="the folder that holds the tables")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of printing its top",
        )
        subparser.add_argument(
            "--valuation-date", type=date.fromisoformat, default=DEFAULTS.valuation_date
        )
        subparser.add_argument("--first-year", type=int, default=DEFAULTS.first_year)
        subparser.add_argument(
            "--final-age-months", type=int, default=DEFAULTS.final_age_months
        )
        return subparser

    add_command("land", _land).add_argument("folder")
    add_command("load-assumptions", _load_assumptions).add_argument("folder")
    add_command("load-dimensions", _load_dimensions).add_argument("folder")
    add_command("load-labels", _load_labels).add_argument("folder")
    add_command("validate", _validate)
    add_command("build", _build)
    add_command("test", _test)
    reserve_parser = add_command("reserve", _reserve)
    reserve_parser.add_argument(
        "--trend-source", default="assumed", help="assumed, estimated or both"
    )
    reserve_parser.add_argument(
        "--trend-value",
        type=float,
        help="a loss trend to assume in place of the table's",
    )
    reserve_parser.add_argument("--label")
    reserve_parser.add_argument(
        "--clock",
        type=_parse_timestamp,
        help="the time that names the runs; repeat it to resume a call",
    )
    add_command("promote", _promote).add_argument("run_id")
    add_command("publish", _publish)
    close_parser = add_command("close", _close)
    close_parser.add_argument("folder")
    close_parser.add_argument("--label")
    add_command("purge", _purge).add_argument(
        "--years", type=int, required=True, help="the retention period"
    )
    add_command("merge", _merge).add_argument(
        "--since",
        type=_parse_timestamp,
        required=True,
        help="no later than the last merge",
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("folder")
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without one, the job stops when it has caught up",
    )
    add_command("query", _query).add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    return parser


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
