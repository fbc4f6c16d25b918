"""Streaming ledger validation that routes each row to the valid table or the quarantine table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.operators import ledger
from lossdev.operators.relational import union_all
from lossdev.operators.skew import narrow
from lossdev.schemas import MONEY, QUARANTINE
from lossdev.session import run_concurrently
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.change_log import ChangeLog
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.streaming.feeds import Feed, with_earlier_copies

VALID_SCHEMA = (
    "claim_id string, transaction_date date, transaction_type string, amount_raw string, transaction_id string, "
    f"amount {MONEY}, portfolio_id bigint, rating_group string, accident_year int"
)


def valid_table(store: Store) -> ChangeLog:
    return ChangeLog(store, "valid_transactions", VALID_SCHEMA)


def quarantine_table(store: Store) -> ChangeLog:
    return ChangeLog(
        store, "rejected_transactions", QUARANTINE["quarantined_transactions"]
    )


def start_cleaning(
    store: Store, feed: Feed, claims: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Start a query that applies the five validation rules. Deduplication keeps the first row to arrive.

    Duplicates must be quarantined with the rules they triggered, so they cannot simply be dropped. Instead, each
    batch is unioned with a placeholder row, with a null id, for every dedup key already in either output table.
    The placeholder ranks first, so all matching rows in the batch are flagged as duplicates.

    Args:
        claims: Cleaned claim headers. These are looked up for every batch, so pass a stored table, ideally sorted by id.
    """

    def validate_and_write(df: DataFrame, batch_id: int) -> None:
        flagged_df = ledger.flag_transactions(
            df, narrow(claims, df, "claim_id"), settings
        )
        incoming_df = flagged_df.filter(F.col("transaction_id").isNotNull()).drop(
            "report_date", "dedup_rank"
        )
        with temporary_copy(store.spark, incoming_df) as validated_df:
            valid_df = validated_df.filter("is_valid").withColumnRenamed(
                "amount_numeric", "amount"
            )
            outputs = [
                (valid_table(store), valid_df),
                (quarantine_table(store), ledger.quarantined_rows(validated_df)),
            ]
            run_concurrently(
                store.spark,
                [
                    partial(table.record, batch_id, output_df)
                    for table, output_df in outputs
                ],
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with with_earlier_copies(
            ledger.parse_amounts(batch_df), _read_prior_entries(store, batch_id)
        ) as combined_df:
            validate_and_write(combined_df, batch_id)

    stream_df = feed.read(store.spark, "claims_transactions").drop("received_at")
    return feed.start_batches(stream_df, store, "cleaning", process_batch)


def valid_transactions(store: Store) -> DataFrame:
    table = valid_table(store)
    return table.rows().select(*table.columns)


def quarantined_transactions(store: Store) -> DataFrame:
    table = quarantine_table(store)
    return table.rows().select(*table.columns)


def _read_prior_entries(store: Store, batch_id: int) -> DataFrame:
    """Return each dedup key from prior batches once, using its first occurrence, whether valid or quarantined."""
    is_first = ~F.col("rules_triggered").contains("duplicate_transaction")
    prior_dfs = valid_table(store).rows(before=batch_id), quarantine_table(store).rows(
        before=batch_id
    ).filter(is_first)
    return union_all(df.select(*ledger.DEDUP_KEY) for df in prior_dfs)
