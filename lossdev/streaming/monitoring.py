"""Monitor the ledger stream with weekly data quality metrics and payment outlier alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.functions.dates import utc_date, week_start
from lossdev.operators import ledger, outliers
from lossdev.operators.skew import narrow, restrict
from lossdev.schemas import MONEY
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.change_log import ChangeLog, KeyedTable
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.streaming.feeds import Feed

LATE_AFTER_DAYS = 30

# Maps each weekly count column to the validation flag it counts.
RULE_COUNTS = {
    "orphan_rows": "is_orphan",
    "non_numeric_rows": "is_non_numeric",
    "non_positive_rows": "is_negative_or_zero_payment",
    "out_of_bounds_rows": "is_date_out_of_bounds",
}
WEEK_SCHEMA = "week_start date, " + ", ".join(
    f"{name} bigint" for name in ["row_count", *RULE_COUNTS, "failed_rows", "late_rows"]
)
ALERT_SCHEMA = (
    "transaction_id string, claim_id string, portfolio_id bigint, rating_group string, received_at timestamp, "
    f"amount_numeric {MONEY}, log_z double"
)


def weekly_quality(store: Store) -> KeyedTable:
    return KeyedTable(store, "weekly_quality", WEEK_SCHEMA, ["week_start"])


def compute_weekly_counts(
    staged_df: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows, validation failures and late rows by the UTC week they were received."""
    received_date = utc_date(F.col("received_at"))
    return (
        ledger.flag_entry_rules(staged_df, claims, settings)
        .groupBy(week_start(received_date).alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(flag).alias(name) for name, flag in RULE_COUNTS.items()],
            F.count_if(ledger.fails_entry_rule()).alias("failed_rows"),
            F.count_if(
                F.datediff(received_date, "transaction_date") > LATE_AFTER_DAYS
            ).alias("late_rows"),
        )
    )


def start_quality_monitor(
    store: Store, feed: Feed, claims: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Add each micro-batch to the weekly counts. There is no watermark, so late rows are always counted."""
    table = weekly_quality(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_df = compute_weekly_counts(
            ledger.parse_amounts(batch_df),
            narrow(claims, batch_df, "claim_id"),
            settings,
        )
        with temporary_copy(store.spark, weekly_df) as counts_df:
            table.record(batch_id, table.accumulated(batch_id, counts_df))

    stream_df = feed.read(store.spark, "claims_transactions").drop("transaction_id")
    return feed.start_scans(stream_df, store, "quality_monitor", process_batch)


def alert_table(store: Store) -> ChangeLog:
    return ChangeLog(store, "payment_alerts", ALERT_SCHEMA)


def start_payment_alerts(
    store: Store,
    feed: Feed,
    headers: DataFrame,
    earlier_ledger: DataFrame,
    since: datetime,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Alert on payments received at or after ``since`` that are outliers against their group's historical baseline.

    Baselines are persisted on the first run and reused across restarts. Each transaction alerts at most once.

    Args:
        headers: Raw claim headers.
        earlier_ledger: Raw ledger rows. Those received before ``since`` are used to compute the baselines.
    """
    is_new = F.col("received_at") >= F.lit(since)
    claims_df = outliers.select_raw_groups(headers)
    if not store.exists("payment_baselines"):
        history_df = ledger.parse_amounts(earlier_ledger.filter(~is_new))
        store.write(
            "payment_baselines", outliers.payment_baselines(history_df, claims_df)
        )
    baselines_df = store.read("payment_baselines")
    table = alert_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_copy(
            store.spark, restrict(claims_df, batch_df, "claim_id")
        ) as batch_claims_df:
            lookup_df = outliers.with_baselines(
                batch_claims_df, restrict(baselines_df, batch_claims_df, "portfolio_id")
            )
            alerts_df = (
                outliers.score_payments(batch_df, lookup_df, settings)
                .filter("is_outlier")
                .select(*table.columns)
            )
            existing_alerts_df = narrow(
                table.rows(before=batch_id), batch_df, "transaction_id"
            )
            table.record(
                batch_id,
                alerts_df.distinct().join(
                    existing_alerts_df, "transaction_id", "left_anti"
                ),
            )

    stream_df = ledger.parse_amounts(feed.read(store.spark, "claims_transactions"))
    payments_df = stream_df.filter(is_new & outliers.is_positive_payment()).drop(
        "amount_raw", "transaction_date"
    )
    return feed.start_batches(payments_df, store, "payment_alerts", process_batch)


def payment_alerts(store: Store) -> DataFrame:
    table = alert_table(store)
    return table.rows().select(*table.columns)
