"""Incrementally upsert claims into the claim table.

New rows can affect other claims: a new header can shift its group's median report lag, which changes the imputed
report dates of existing claims and therefore which of their transactions are valid. A merge recomputes each claim
with new rows or a changed date from its full ledger history, and writes only the claims that changed.
Medians are computed from stored lag counts, so unaffected claims do not need to be cleaned again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev import schemas
from lossdev.book import DATED_HEADER_COLUMNS, Book
from lossdev.operators import headers, ledger
from lossdev.operators.relational import union_all
from lossdev.operators.skew import skew_aware_join, narrow, restrict
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.change_log import CHANGE_NO, ChangeLog, KeyedTable
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.sources.tables import Source
from lossdev.vocabulary import GROUP_KEY, PORTFOLIO_KEY

# Columns of a stored claim that can change when new rows arrive.
MUTABLE_COLUMNS = [
    "report_date",
    "cumulative_paid",
    "payment_count",
    "latest_case_reserve",
]


def claim_table(store: Store) -> KeyedTable:
    return KeyedTable(
        store,
        "claim_table",
        f"{schemas.MARTS['fct_claim']}, merge_action string",
        ["claim_id"],
    )


def init_claim_table(
    store: Store, source: Source, settings: Settings = DEFAULTS
) -> None:
    """Initialise the claim table with a full load.

    Raises:
        ValueError: The store already contains a claim table.
    """
    table = claim_table(store)
    if table.next_number():
        raise ValueError(
            f"{store.folder.path} already holds a claim table; merge into it instead"
        )
    _get_lag_change_log(store).record(
        0,
        headers.count_claims_by_lag(
            source("claims_header").select(*DATED_HEADER_COLUMNS).distinct()
        ),
    )
    table.record(
        0,
        Book(source, settings).claim_fact.withColumn("merge_action", F.lit("inserted")),
    )


def merge_claims(
    store: Store,
    source: Source,
    new_headers_df: DataFrame,
    new_ledger_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Atomically upsert new and changed claims.

    Args:
        source: All rows received so far, including the new ones.
        new_headers_df: Headers received since the last merge. Previously merged rows can safely be included.
        new_ledger_df: Ledger rows received since the last merge. Previously merged rows can safely be included.

    Raises:
        LookupError: The table has not been initialised by :func:`init_claim_table`.
    """
    table = claim_table(store)
    lag_log = _get_lag_change_log(store)
    change_no = table.next_number()
    if not (change_no and lag_log.next_number()):
        raise LookupError(
            f"{store.folder.path} holds no claim table with its report lags; store the claims first"
        )
    incoming_df = new_headers_df.select(*DATED_HEADER_COLUMNS).distinct()
    existing_df = narrow(table.rows(), new_headers_df, "claim_id")
    lag_log.record(
        change_no,
        headers.count_claims_by_lag(
            incoming_df.join(existing_df, "claim_id", "left_anti")
        ),
    )
    reimpute_df = _find_claims_to_reimpute(table, lag_log, change_no)
    affected_ids_df = union_all(
        df.select("claim_id") for df in (new_headers_df, new_ledger_df, reimpute_df)
    )
    with temporary_copy(
        store.spark,
        restrict(
            source("claims_header").drop("received_at"), affected_ids_df, "claim_id"
        ),
    ) as raw_headers_df:
        claims_df = headers.clean_headers(
            raw_headers_df, restrict(lag_log.rows(), raw_headers_df, "portfolio_id")
        )
        # Any transactions from unaffected claims have no matching header here and are dropped as orphans.
        staged_df = ledger.parse_amounts(
            narrow(source("claims_transactions"), raw_headers_df, "claim_id")
        )
        existing_df = table.read(among=raw_headers_df).select(
            "claim_id", F.struct(*MUTABLE_COLUMNS).alias("stored")
        )
        action = F.when(F.col("stored").isNull(), "inserted").when(
            F.col("stored") != F.struct(*MUTABLE_COLUMNS), "updated"
        )
        recomputed_df = Book(
            source, settings, claims=claims_df, staged=staged_df
        ).claim_fact.join(existing_df, "claim_id", "left")
        table.record(
            change_no,
            recomputed_df.withColumn("merge_action", action).filter(action.isNotNull()),
        )


def read_merged_claims(store: Store) -> DataFrame:
    """Return the claim table, with ``merge_action`` showing how the latest merge affected each claim."""
    table = claim_table(store)
    in_last_merge = F.col(CHANGE_NO) == table.next_number() - 1
    action = F.when(in_last_merge, F.col("merge_action")).otherwise("unchanged")
    return table.read().withColumn("merge_action", action).drop(CHANGE_NO)


def _get_lag_change_log(store: Store) -> ChangeLog:
    """Return the change log of report lag counts for the claims inserted by each merge.

    The log is written before the claim table, and a retried merge overwrites its own entry.
    """

    def sum_lag_counts(counts_df: DataFrame) -> DataFrame:
        agg_exprs = F.sum("claims").alias("claims"), F.max(CHANGE_NO).alias(CHANGE_NO)
        return counts_df.groupBy(*GROUP_KEY, "lag_days").agg(*agg_exprs)

    schema = "portfolio_id bigint, rating_group string, lag_days int, claims bigint"
    return ChangeLog(store, "claim_table_lags", schema, sum_lag_counts)


def _find_claims_to_reimpute(
    table: KeyedTable, lag_log: ChangeLog, change_no: int
) -> DataFrame:
    """Return stored claims with an imputed report date in groups whose median lag changed in this merge."""
    new_counts_df = lag_log.change(change_no)
    prior_counts_df = restrict(
        lag_log.rows(before=change_no), new_counts_df, "portfolio_id"
    ).withColumn("earlier_claims", F.col("claims"))
    median_changed = ~headers.median_lag_with_fallback(F.col("claims")).eqNullSafe(
        headers.median_lag_with_fallback(F.zeroifnull("earlier_claims"))
    )
    counts_df = (
        union_all([prior_counts_df, new_counts_df])
        .repartition(*PORTFOLIO_KEY)
        .withColumn("has_moved", median_changed)
    )
    changed_groups_df = (
        headers.label_unclassified(counts_df.filter("has_moved"))
        .select(*GROUP_KEY)
        .distinct()
    )
    imputed_df = restrict(
        table.rows().filter("report_date_was_imputed"),
        changed_groups_df,
        "portfolio_id",
    )
    return skew_aware_join(imputed_df, changed_groups_df, GROUP_KEY, "left_semi")
