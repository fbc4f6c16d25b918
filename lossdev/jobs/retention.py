"""Purge closed claims that are past their retention period from the landing tables."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false
from lossdev.operators.skew import skew_aware_join
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import LANDING, QUALITY
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.vocabulary import CLAIM_KEY, CLOSED, PORTFOLIO_KEY

LOG = logging.getLogger(__name__)


def retention_cutoff(valuation_date: date, years: int) -> Column:
    """Return the latest close date for which a claim is past its retention period."""
    if years < 0:
        raise ValueError(f"a retention period cannot be {years} years")
    return F.add_months(F.lit(valuation_date), -12 * years)


def flag_expired_claims(
    headers: DataFrame, ledger: DataFrame, cutoff: Column
) -> DataFrame:
    """Return one row per claim ID in either table, with its ``ledger_rows`` count and ``is_expired`` flag.

    A claim is expired if it closed on or before the cutoff and none of its transactions, valid or invalid, has a
    null date or a date after the cutoff.
    """
    is_recent = ~_is_expired_transaction(cutoff)
    activity_df = ledger.groupBy("claim_id").agg(
        F.count("*").alias("ledger_rows"), F.bool_or(is_recent).alias("is_active")
    )
    closed_by_cutoff = _is_expired_header(cutoff)
    claims_df = headers.groupBy("claim_id").agg(
        F.max("portfolio_id").alias("portfolio_id"),
        F.bool_and(closed_by_cutoff).alias("is_old"),
    )
    return claims_df.join(activity_df, "claim_id", "full").select(
        "claim_id",
        *PORTFOLIO_KEY,
        F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows"),
        (null_as_false(F.col("is_old")) & ~null_as_false(F.col("is_active"))).alias(
            "is_expired"
        ),
    )


def summarize_purge(flagged_df: DataFrame) -> DataFrame:
    """Count purged and retained claims and ledger rows per portfolio. Orphans are grouped under a null portfolio."""
    is_expired = F.col("is_expired")
    row_count = F.col("ledger_rows")
    return flagged_df.groupBy(*PORTFOLIO_KEY).agg(
        F.count_if(is_expired).alias("claims_purged"),
        F.count_if(~is_expired & F.col("portfolio_id").isNotNull()).alias(
            "claims_kept"
        ),
        F.sum(F.when(is_expired, row_count).otherwise(0)).alias("rows_purged"),
        F.sum(F.when(is_expired, 0).otherwise(row_count)).alias("rows_kept"),
    )


def purge_expired(
    store: Store,
    retention_years: int = 3,
    settings: Settings = DEFAULTS,
    erase: bool = False,
) -> DataFrame:
    """Delete expired claims from the header and ledger landing tables, and return a purge summary.

    The ledger is overwritten first. If the job fails between the writes, the headers still identify the same expired
    claims and a rerun completes the purge. The reverse order would leave orphaned ledger rows.

    Args:
        erase: After overwriting both tables, delete the superseded versions that were written through ``store``.
            Versions from other runs are never deleted. Remaining versions are logged for the store's owner to remove.
    """
    landing = store.area(LANDING)
    quality = store.area(QUALITY)
    tables = {
        table: landing.read_as_written(table)
        for table in ("claims_transactions", "claims_header")
    }
    cutoff = retention_cutoff(settings.valuation_date, retention_years)
    flagged_df = flag_expired_claims(
        tables["claims_header"], tables["claims_transactions"], cutoff
    )
    with temporary_copy(store.spark, flagged_df) as flagged_snapshot_df:
        expired_ids_df = flagged_snapshot_df.filter("is_expired").select("claim_id")
        quality.write("purge_account", summarize_purge(flagged_snapshot_df))
        if not expired_ids_df.isEmpty():
            expiry_filters = {
                "claims_transactions": _is_expired_transaction(cutoff),
                "claims_header": _is_expired_header(cutoff),
            }
            for table, df in tables.items():
                # Every row of an expired claim matches the expiry filter, so other rows skip the join and its shuffle.
                retained_df = skew_aware_join(
                    df.filter(expiry_filters[table]),
                    expired_ids_df,
                    CLAIM_KEY,
                    "left_anti",
                )
                landing.write(
                    table, df.filter(~expiry_filters[table]).unionByName(retained_df)
                )
    for table in tables:
        if erase:
            landing.erase_superseded(table)
        if remaining_versions := landing.superseded(table):
            LOG.warning(
                "purged rows may remain in the superseded %s",
                ", ".join(remaining_versions),
            )
    return quality.read("purge_account")


def _is_expired_transaction(cutoff: Column) -> Column:
    return null_as_false(F.col("transaction_date") <= cutoff)


def _is_expired_header(cutoff: Column) -> Column:
    return null_as_false((F.col("status") == CLOSED) & (F.col("close_date") <= cutoff))
