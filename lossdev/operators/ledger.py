"""Ledger cleaning: parse amounts, apply five exclusion rules and split into valid and quarantined rows.

An *entry* is a distinct value of the deduplication key: claim, date, type and raw amount. Rows with the same key
are duplicates, and the one with the lowest transaction id is kept.

The ledger is shuffled once, by claim, so deduplication and the header join run in the same task. Hot claims are
salted by entry across many tasks. Entries with too many duplicates for one task are pre-aggregated or ranked
separately first.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false
from lossdev.functions.money import parse_amount
from lossdev.operators.ranking import number_hot_key_rows
from lossdev.operators.relational import union_all
from lossdev.operators.skew import Crowding, get_rows_per_task
from lossdev.schemas import get_column_names
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import CLAIM_KEY, COHORT_KEY, ESTIMATE, PAYMENT

CONTENT_COLUMNS = ["transaction_date", "transaction_type", "amount_raw"]
DEDUP_KEY = [*CLAIM_KEY, *CONTENT_COLUMNS]
STAGED_COLUMNS = [
    "transaction_id",
    "claim_id",
    "transaction_date",
    "transaction_type",
    "amount_raw",
    "amount_numeric",
]
MOVEMENT_COLUMNS = [
    "transaction_id",
    "claim_id",
    "transaction_date",
    "transaction_type",
    "amount",
]

# Map each exclusion rule to its flag column, in priority order: a row that fails several is attributed to the first.
RULE_FLAGS = {
    "orphan_claim_id": "is_orphan",
    "non_numeric_amount": "is_non_numeric",
    "negative_or_zero_payment": "is_negative_or_zero_payment",
    "date_out_of_bounds": "is_date_out_of_bounds",
    "duplicate_transaction": "is_duplicate",
}
ENTRY_FLAGS = [flag for flag in RULE_FLAGS.values() if flag != "is_duplicate"]


class HotSpots(NamedTuple):
    """Hot keys: the claims and entries with too many ledger rows for one task. Also valid for subsets of the ledger."""

    claims: Crowding
    entries: Crowding

    @classmethod
    def measure(cls, staged: DataFrame) -> "HotSpots":
        return cls(*Crowding.measure_each(staged, CLAIM_KEY, DEDUP_KEY))


def is_payment() -> Column:
    return F.col("transaction_type") == PAYMENT


def is_estimate() -> Column:
    return F.col("transaction_type") == ESTIMATE


def fails_entry_rule() -> Column:
    """True for a flagged row that fails any rule other than the duplicate check."""
    return reduce(or_, map(F.col, ENTRY_FLAGS))


def parse_amounts(ledger: DataFrame) -> DataFrame:
    """Rename ``amount`` to ``amount_raw`` and parse it into ``amount_numeric``, which is null if parsing fails."""
    staged = ledger.withColumnRenamed("amount", "amount_raw")
    return staged.withColumn("amount_numeric", parse_amount(F.col("amount_raw")))


def deduplicate_entries(staged: DataFrame, hot_keys: HotSpots) -> DataFrame:
    """Return one row per entry with its number of ``copies``, partitioned by claim. Does not read transaction ids."""
    aggregates = [
        F.max("amount_numeric").alias("amount_numeric"),
        F.sum("copies").alias("copies"),
    ]
    return aggregate_entries(
        staged.withColumn("copies", F.lit(1)), hot_keys, aggregates
    )


def aggregate_entries(
    staged: DataFrame, hot_keys: HotSpots, aggregates: list[Column]
) -> DataFrame:
    """Aggregate to one row per entry, partitioned by claim.

    Each aggregate must be aliased to its input column and be safe to apply in two stages.
    """
    df = _preaggregate_hot_entries(staged, hot_keys, aggregates)
    return (
        hot_keys.claims.deal(df, CONTENT_COLUMNS)
        .groupBy(*hot_keys.claims.place, *CONTENT_COLUMNS)
        .agg(*aggregates)
    )


def keep_first_occurrences(staged: DataFrame, hot_keys: HotSpots) -> DataFrame:
    """Keep the row with the lowest transaction id for each entry, partitioned by claim."""
    first_values = [
        F.min_by(name, "transaction_id").alias(name)
        for name in staged.columns
        if name not in DEDUP_KEY
    ]
    df = hot_keys.claims.deal(
        _preaggregate_hot_entries(staged, hot_keys, first_values), CONTENT_COLUMNS
    )
    is_first = F.lag(F.lit(False), 1, True).over(_dedup_window(hot_keys))
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def with_dedup_rank(staged: DataFrame, hot_keys: HotSpots) -> DataFrame:
    """Add each row's ``dedup_rank`` within its entry and a ``has_copies`` flag. The output is partitioned by claim."""
    df = staged.select(*STAGED_COLUMNS)
    salt_columns = CONTENT_COLUMNS
    window = _dedup_window(hot_keys)
    rank = F.row_number().over(window).cast("long")
    has_next = F.lead(F.lit(True), 1, False).over(window)
    if hot_keys.entries.lanes:
        ranked_hot_rows = number_hot_key_rows(
            df, hot_keys.entries, ["transaction_id"], "known_rank"
        )
        df = union_all([df.filter(~hot_keys.entries.is_crowded()), ranked_hot_rows])
        salt_columns = [*CONTENT_COLUMNS, "known_rank"]
        rank = F.coalesce("known_rank", rank)
        has_next = F.coalesce(F.col("group_size") > 1, has_next)
    return (
        hot_keys.claims.deal(df, salt_columns)
        .withColumns({"dedup_rank": rank, "has_copies": has_next})
        .withColumn("has_copies", F.col("has_copies") | (F.col("dedup_rank") > 1))
        .drop("known_rank", "group_size")
    )


def flag_entry_rules(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    claim_skew: Crowding | None = None,
    also: Sequence[str] = (),
    keep_place: bool = False,
) -> DataFrame:
    """Add each row's cohort and report date, and the four flags that do not depend on other ledger rows.

    A rule that cannot be evaluated because the transaction date or type is missing counts as failed, so flags are
    never null.

    Args:
        claim_skew: The ledger's precomputed skew by claim, if ``staged`` is too expensive to measure.
        also: Additional columns to include from ``claims``.
        keep_place: Passed through to :meth:`Crowding.join`.
    """
    claim_skew = claim_skew or Crowding.measure(staged, CLAIM_KEY)
    headers = claims.select(
        "claim_id", *COHORT_KEY, "report_date", *also, F.lit(True).alias("_has_header")
    )
    txn_date = F.col("transaction_date")
    amount = F.col("amount_numeric")
    may_be_payment = F.col("transaction_type").isNull() | is_payment()
    flags = {
        "is_orphan": F.col("_has_header").isNull(),
        "is_non_numeric": amount.isNull(),
        "is_negative_or_zero_payment": null_as_false(may_be_payment & (amount <= 0)),
        "is_date_out_of_bounds": txn_date.isNull()
        | (txn_date > settings.valuation_date)
        | null_as_false(txn_date < F.col("report_date")),
    }
    return (
        claim_skew.join(staged, headers, "left", keep_place=keep_place)
        .withColumns(flags)
        .drop("_has_header")
    )


def flag_distinct_entries(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotSpots | None = None,
) -> DataFrame:
    """Apply :func:`deduplicate_entries` to the ledger, then add the flags from :func:`flag_entry_rules`."""
    hot_keys = hot_keys or HotSpots.measure(staged)
    return flag_entry_rules(
        deduplicate_entries(staged, hot_keys), claims, settings, hot_keys.claims
    )


def with_validity_flags(flagged: DataFrame, is_duplicate: Column) -> DataFrame:
    """Add ``is_duplicate``, and ``is_valid`` for rows that pass all five rules."""
    df = flagged.withColumn("is_duplicate", is_duplicate)
    return df.withColumn("is_valid", ~fails_entry_rule() & ~F.col("is_duplicate"))


def flag_transactions(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotSpots | None = None,
) -> DataFrame:
    """Add ``dedup_rank``, all five rule flags and ``is_valid`` to every ledger row."""
    hot_keys = hot_keys or HotSpots.measure(staged)
    flagged = flag_entry_rules(
        with_dedup_rank(staged, hot_keys).drop("has_copies"),
        claims,
        settings,
        hot_keys.claims,
    )
    return with_validity_flags(flagged, F.col("dedup_rank") > 1)


def valid_transactions(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotSpots | None = None,
    keep_place: bool = False,
) -> DataFrame:
    """Return the rows that pass all five rules, with their cohort and parsed amount."""
    hot_keys = hot_keys or HotSpots.measure(staged)
    return filter_passing_rows(
        flag_entry_rules(
            keep_first_occurrences(staged, hot_keys),
            claims,
            settings,
            hot_keys.claims,
            keep_place=keep_place,
        )
    )


def valid_entries(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    hot_keys: HotSpots | None = None,
) -> DataFrame:
    """Return the rows of :func:`valid_transactions` without transaction ids, which sums and counts do not need."""
    return filter_passing_rows(
        flag_distinct_entries(staged, claims, settings, hot_keys)
    ).drop("copies")


def filter_passing_rows(flagged: DataFrame) -> DataFrame:
    """Keep the rows with no flag set by :func:`flag_entry_rules`, and rename ``amount_numeric`` to ``amount``."""
    valid = flagged.filter(~fails_entry_rule())
    return valid.drop("report_date", *ENTRY_FLAGS).withColumnRenamed(
        "amount_numeric", "amount"
    )


def fact_columns() -> list[str]:
    return get_column_names("fct_claim_transactions")


def with_rejection_reasons(flagged: DataFrame) -> DataFrame:
    """Add ``rule_name`` (first failed rule) and ``rules_triggered`` (all failed rules), both null for valid rows."""
    failed_rules = [F.when(F.col(flag), rule) for rule, flag in RULE_FLAGS.items()]
    rules_triggered = F.when(~F.col("is_valid"), F.concat_ws(",", *failed_rules))
    return flagged.withColumns(
        {"rule_name": F.coalesce(*failed_rules), "rules_triggered": rules_triggered}
    )


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """Return the invalid rows of a flagged ledger with their rejection reasons."""
    return with_rejection_reasons(flagged.filter(~F.col("is_valid"))).select(
        *get_column_names("quarantined_transactions")
    )


def duplicate_groups(staged: DataFrame) -> DataFrame:
    """Return one row per duplicated entry, with its transaction ids as a sorted, comma-separated list.

    The ids are sorted and concatenated in bounded chunks, so a group's final task only concatenates the chunks. Use
    :func:`duplicate_members` instead if a group's ids would not fit in a single string.
    """

    def concat_sorted_ids(order_column: str, id_column: str) -> Column:
        sorted_structs = F.sort_array(F.collect_list(F.struct(order_column, id_column)))
        return F.array_join(sorted_structs[id_column], ",").alias("transaction_ids")

    return (
        with_dedup_rank(staged, HotSpots.measure(staged))
        .filter("has_copies")
        .groupBy(
            *DEDUP_KEY,
            F.floor(F.col("dedup_rank") / get_rows_per_task(staged.sparkSession)).alias(
                "piece"
            )
        )
        .agg(
            F.count("*").alias("row_count"),
            concat_sorted_ids("dedup_rank", "transaction_id"),
        )
        .groupBy(*DEDUP_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            concat_sorted_ids("piece", "transaction_ids"),
        )
        .withColumnRenamed("amount_raw", "amount")
    )


def duplicate_members(staged: DataFrame) -> DataFrame:
    """Return every row of each duplicated entry with a 1-based ``copy_no``. Hot entries are split across tasks."""
    duplicates = with_dedup_rank(staged, HotSpots.measure(staged)).filter("has_copies")
    members = duplicates.select(
        *DEDUP_KEY, F.col("dedup_rank").alias("copy_no"), "transaction_id"
    )
    return members.withColumnRenamed("amount_raw", "amount")


def _preaggregate_hot_entries(
    df: DataFrame, hot_keys: HotSpots, aggregates: list[Column]
) -> DataFrame:
    """Reduce each hot entry to one row. Map-side aggregation means each task shuffles only one row per entry."""
    if not hot_keys.entries.lanes:
        return df
    is_hot = hot_keys.entries.is_crowded()
    return union_all(
        [df.filter(~is_hot), df.filter(is_hot).groupBy(*DEDUP_KEY).agg(*aggregates)]
    )


def _dedup_window(hot_keys: HotSpots) -> WindowSpec:
    return Window.partitionBy(*hot_keys.claims.place, *CONTENT_COLUMNS).orderBy(
        "transaction_id"
    )
