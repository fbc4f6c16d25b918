"""Point-in-time snapshots of the raw extract at an earlier valuation date."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.vocabulary import OPEN


class Snapshot(NamedTuple):
    headers: DataFrame
    ledger: DataFrame


def snapshot_as_of(headers: DataFrame, ledger: DataFrame, as_of: date) -> Snapshot:
    """Reconstruct the headers and ledger at ``as_of``, excluding all later activity.

    A claim is included if it was reported or had a ledger row by that date. Later report and close dates are set to
    null, and claims closed later are marked open. Each header gets its transaction count and latest transaction date
    within the snapshot.
    """
    ledger_as_of = ledger.filter(F.col("transaction_date") <= as_of)
    activity = ledger_as_of.groupBy("claim_id").agg(
        F.count("*").alias("transaction_count"),
        F.max("transaction_date").alias("last_transaction_date"),
    )
    report_date = F.col("report_date")
    close_date = F.col("close_date")
    headers_as_of = (
        headers.drop("transaction_count", "last_transaction_date")
        .distinct()
        .join(activity, "claim_id", "left")
        .filter((report_date <= as_of) | F.col("transaction_count").isNotNull())
        .withColumns(
            {
                "report_date": F.when(report_date <= as_of, report_date),
                "close_date": F.when(close_date <= as_of, close_date),
                "status": F.when(close_date > as_of, OPEN).otherwise(F.col("status")),
                "transaction_count": F.coalesce("transaction_count", F.lit(0)),
            }
        )
    )
    return Snapshot(headers_as_of, ledger_as_of)
