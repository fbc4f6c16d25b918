"""Incrementally update claim positions and the paid triangle, regardless of ledger arrival order.

Each micro-batch is deduplicated against a state table of all payments seen so far. New payments are added
to their claims and triangle cells, and only the affected rows are written.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.functions.arithmetic import null_as_false
from lossdev.functions.dates import development_age, utc_date
from lossdev.functions.money import sum_money
from lossdev.operators import ledger
from lossdev.operators.claims import latest_estimate
from lossdev.operators.skew import key_hash, skew_aware_join, narrow
from lossdev.operators.triangles import first_cell_year, last_cell_year
from lossdev.schemas import MARTS, MONEY, MONEY_TOTAL
from lossdev.session import run_concurrently
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.change_log import ChangeLog, KeyedTable
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.streaming.feeds import Feed, with_earlier_copies
from lossdev.vocabulary import CELL_KEY, CLAIM_KEY, COHORT_KEY

POSITION_SCHEMA = (
    f"claim_id string, portfolio_id bigint, cumulative_paid {MONEY_TOTAL}, payment_count bigint, "
    f"latest_case_reserve {MONEY}, last_transaction_date date"
)
ENTRY_SCHEMA = (
    "claim_id string, transaction_date date, transaction_type string, amount_raw string"
)
# A payment is recorded when first seen, and again if a duplicate has an earlier received year than the one stored.
RECEIPT_SCHEMA = (
    f"{ENTRY_SCHEMA}, amount {MONEY}, portfolio_id bigint, rating_group string, accident_year int, "
    "received_in int, known_in int, was_counted boolean"
)
ESTIMATE_SCHEMA = (
    "claim_id string, transaction_date date, amount_raw string, transaction_type string, transaction_id string, "
    f"amount {MONEY}"
)


def claim_positions(store: Store) -> KeyedTable:
    return KeyedTable(store, "claim_positions", POSITION_SCHEMA, ["claim_id"])


def triangle_cells(store: Store) -> KeyedTable:
    return KeyedTable(
        store,
        "triangle_cells",
        f"{MARTS['fct_triangle_cell']}, late_paid {MONEY_TOTAL}",
        CELL_KEY,
    )


def start_claim_positions(
    store: Store, feed: Feed, claims: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Upsert the paid total, case reserve and last transaction date of every claim affected by a micro-batch.

    Only payments need deduplication state, since only they can be double counted. A late duplicate with a lower id
    can change which estimate ranks last, so all estimates from a claim's latest date are also kept in a state table.

    Args:
        claims: Cleaned claim headers. Every batch looks up its claims, so pass a stored table, ideally sorted by id.
    """
    positions = claim_positions(store)
    estimate_log = ChangeLog(
        store, "standing_estimates", ESTIMATE_SCHEMA, fold=_filter_latest_day
    )
    payment_log = ChangeLog(store, "counted_payments", ENTRY_SCHEMA)

    def apply_changes(entries_df: DataFrame, batch_id: int) -> None:
        outputs = [
            (payment_log, ledger.is_payment()),
            (estimate_log, ledger.is_estimate()),
        ]
        run_concurrently(
            store.spark,
            [
                partial(table.record, batch_id, entries_df.filter(predicate))
                for table, predicate in outputs
            ],
        )
        per_claim_df = entries_df.groupBy("claim_id").agg(
            F.max("portfolio_id").alias("portfolio_id"),
            sum_money("amount", ledger.is_payment()).alias("cumulative_paid"),
            F.count_if(ledger.is_payment()).alias("payment_count"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
        with temporary_copy(store.spark, per_claim_df) as increments_df:
            reserves_df = _get_latest_case_reserves(
                narrow(
                    estimate_log.rows(before=batch_id + 1), increments_df, "claim_id"
                )
            )
            totals_df = positions.accumulated(
                batch_id,
                increments_df,
                {"portfolio_id": F.max, "last_transaction_date": F.max},
            )
            positions.record(
                batch_id,
                totals_df.join(reserves_df, "claim_id", "left").fillna(
                    0, ["latest_case_reserve"]
                ),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_df = payment_log.rows(before=batch_id).select(
            *ledger.DEDUP_KEY, F.lit(True).alias("was_counted")
        )
        with (
            with_earlier_copies(ledger.parse_amounts(batch_df), seen_df) as combined_df,
            temporary_copy(
                store.spark, _compute_position_changes(combined_df, claims, settings)
            ) as entries_df,
        ):
            apply_changes(entries_df, batch_id)

    estimate_id = F.when(ledger.is_estimate(), F.col("transaction_id"))
    stream_df = (
        feed.read(store.spark, "claims_transactions")
        .withColumn("transaction_id", estimate_id)
        .drop("received_at")
    )
    return feed.start_batches(stream_df, store, "claim_positions", process_batch)


def start_paid_triangle(
    store: Store, feed: Feed, claims: DataFrame, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Upsert the cells a micro-batch creates or restates, tracking the amount received after each cell's year-end.

    A new payment counts as late in each of its cells unless it or a duplicate was received by that cell's year-end.
    Such a duplicate may still appear in a later batch.

    Args:
        claims: Cleaned claim headers. Every batch looks up its claims, so pass a stored table, ideally sorted by id.
    """
    cells = triangle_cells(store)
    receipt_log = ChangeLog(store, "payment_receipts", RECEIPT_SCHEMA)
    years = range(settings.first_year, settings.latest_year + 1)
    is_new = F.col("was_counted").isNull()
    received_year = F.col("received_in")

    def is_newly_received_by(cutoff_year: Column | int) -> Column:
        return (received_year <= cutoff_year) & ~null_as_false(
            F.col("known_in") <= cutoff_year
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_columns = F.lit(True).alias("was_counted"), received_year.alias(
            "known_in"
        )
        seen_df = receipt_log.rows(before=batch_id).select(
            *ledger.DEDUP_KEY, *state_columns
        )
        with with_earlier_copies(
            ledger.parse_amounts(batch_df), seen_df
        ) as combined_df:
            hot_keys = ledger.HotSpots.measure(combined_df)
            entries_df = _get_valid_entries(
                combined_df,
                claims,
                settings,
                hot_keys,
                received_in=F.min,
                known_in=F.min,
                was_counted=F.max,
            )
            receipt_log.record(
                batch_id,
                entries_df.filter(is_new | is_newly_received_by(received_year)),
            )
        year = F.col("year")
        yearly_df = (
            receipt_log.change(batch_id)
            .groupBy(
                *COHORT_KEY,
                first_cell_year(F.col("transaction_date"), settings).alias("paid_in"),
            )
            .agg(
                sum_money("amount", is_new).alias("new"),
                F.array(
                    *[
                        sum_money("amount", is_newly_received_by(cutoff))
                        for cutoff in years
                    ]
                ).alias("now_on_time"),
            )
        )
        increments_df = (
            yearly_df.filter(F.col("paid_in") <= last_cell_year(settings))
            .withColumn(
                "year", F.explode(F.sequence("paid_in", last_cell_year(settings)))
            )
            .groupBy(
                *COHORT_KEY,
                development_age(F.col("accident_year"), year).alias("dev_age_months"),
            )
            .agg(
                sum_money("new", year == F.col("paid_in")).alias("incremental_paid"),
                sum_money("new").alias("cumulative_paid"),
                sum_money(
                    F.col("new") - F.get("now_on_time", year - settings.first_year)
                ).alias("late_paid"),
            )
        )
        with temporary_copy(store.spark, increments_df) as changes_df:
            cells.record(batch_id, cells.accumulated(batch_id, changes_df))

    payments_df = feed.read(store.spark, "claims_transactions").filter(
        ledger.is_payment()
    )
    stream_df = payments_df.withColumn(
        "received_in", F.year(utc_date(F.col("received_at")))
    )
    return feed.start_batches(
        stream_df.drop("transaction_id", "received_at"),
        store,
        "paid_triangle",
        process_batch,
    )


def _get_valid_entries(
    df: DataFrame,
    claims: DataFrame,
    settings: Settings,
    hot_keys: ledger.HotSpots,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Return a batch's deduplicated, valid entries, partitioned by claim.

    Rows from earlier batches have no amount, so they fail validation unless this batch contains a duplicate.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"amount_numeric": F.max, **agg_funcs}.items()
    ]
    entries_df = ledger.aggregate_entries(df, hot_keys, agg_exprs)
    batch_claims_df = narrow(claims, df, "claim_id")
    return ledger.filter_passing_rows(
        ledger.flag_entry_rules(
            entries_df, batch_claims_df, settings, hot_keys.claims, keep_place=True
        )
    )


def _compute_position_changes(
    df: DataFrame, claims: DataFrame, settings: Settings
) -> DataFrame:
    """Return valid entries, excluding payments already counted and estimates superseded within their partition."""
    hot_keys = ledger.HotSpots.measure(df)
    txn_date = F.col("transaction_date")
    latest_estimate_date = F.max(F.when(ledger.is_estimate(), txn_date)).over(
        Window.partitionBy(*hot_keys.claims.place)
    )
    return (
        _get_valid_entries(
            df, claims, settings, hot_keys, transaction_id=F.min, was_counted=F.max
        )
        .withColumn(
            "is_replaced",
            null_as_false(ledger.is_estimate() & (txn_date < latest_estimate_date)),
        )
        .filter(F.col("was_counted").isNull() & ~F.col("is_replaced"))
        .select(*ledger.DEDUP_KEY, "transaction_id", "amount", "portfolio_id")
    )


def _filter_latest_day(estimates_df: DataFrame) -> DataFrame:
    """Keep only the estimates from each claim's latest date, since earlier ones are permanently superseded."""
    latest_dates_df = estimates_df.groupBy("claim_id").agg(
        F.max("transaction_date").alias("transaction_date")
    )
    return skew_aware_join(
        estimates_df, latest_dates_df, ["claim_id", "transaction_date"], "left_semi"
    )


def _get_latest_case_reserves(estimates_df: DataFrame) -> DataFrame:
    """Return each claim's latest estimate after deduplicating to the lowest transaction id."""
    min_id = F.min("transaction_id").alias("transaction_id")
    deduplicated_df = estimates_df.groupBy(
        key_hash(CLAIM_KEY), *ledger.DEDUP_KEY, "amount"
    ).agg(min_id)
    latest_reserve = latest_estimate()["amount"].alias("latest_case_reserve")
    return deduplicated_df.groupBy(*CLAIM_KEY).agg(latest_reserve)
