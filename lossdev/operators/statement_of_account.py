"""Claim statements: ledger entries with running balances.

A regular claim is a single window partition. A bulk claim (hot key) is numbered and split into pages, and each page
after the first starts with an opening balance row carried forward from earlier pages, so no task holds more than a page.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossdev.functions.money import to_money_total
from lossdev.operators.ledger import is_estimate, is_payment
from lossdev.operators.ranking import number_hot_key_rows
from lossdev.operators.relational import union_all
from lossdev.operators.skew import KEY_HASH, Crowding, key_hash, get_rows_per_task
from lossdev.vocabulary import CLAIM_KEY

STATEMENT_ORDER = ["transaction_date", "transaction_id"]


def claim_statement(
    valid_entries: DataFrame, claim_skew: Crowding | None = None
) -> DataFrame:
    """Number each claim's valid payments and estimates, and add running paid, case reserve and incurred balances.

    Args:
        valid_entries: Validated ledger entries. Read twice if there is a bulk claim.
        claim_skew: The ledger's skew profile by claim, if already measured.
    """
    movements = {
        "entries": F.lit(1),
        "paid": F.when(is_payment(), F.col("amount")),
        "estimate": F.when(is_estimate(), F.col("amount")),
    }
    entries = valid_entries.filter(is_payment() | is_estimate()).withColumns(movements)
    claim_skew = claim_skew or Crowding.measure(entries, CLAIM_KEY)
    parts = [entries.filter(~claim_skew.is_crowded()).withColumn("page", F.lit(0))]
    if claim_skew.lanes:
        parts += _paginate_entries(
            number_hot_key_rows(entries, claim_skew, STATEMENT_ORDER, "position")
        )
    page_window = Window.partitionBy(KEY_HASH, *CLAIM_KEY, "page").orderBy(
        *STATEMENT_ORDER
    )
    incurred = to_money_total(F.zeroifnull("paid") + F.zeroifnull("estimate"))
    return (
        union_all(parts)
        .select("*", key_hash(CLAIM_KEY))
        .withColumns(_running_balances(page_window))
        .select(
            "transaction_id",
            "claim_id",
            "portfolio_id",
            F.col("entries").alias("entry_no"),
            "transaction_date",
            "transaction_type",
            "amount",
            to_money_total("paid").alias("paid_to_date"),
            F.zeroifnull("estimate").alias("case_reserve"),
            incurred.alias("incurred"),
            to_money_total(incurred - F.lag(incurred, 1, 0).over(page_window)).alias(
                "incurred_movement"
            ),
        )
        .filter(F.col("transaction_id").isNotNull())
    )


def _running_balances(window: WindowSpec) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "entries": F.sum("entries").over(cumulative_window),
        "paid": to_money_total(F.sum("paid").over(cumulative_window)),
        "estimate": F.last("estimate", ignorenulls=True).over(cumulative_window),
    }


def _paginate_entries(numbered_entries: DataFrame) -> list[DataFrame]:
    """Return the entries with page numbers, and the opening balance rows, which have no date and so sort first."""
    paged_entries = numbered_entries.withColumn(
        "page",
        F.floor(F.col("position") / get_rows_per_task(numbered_entries.sparkSession)),
    )
    page_totals = paged_entries.groupBy(*CLAIM_KEY, "page").agg(
        F.sum("entries").alias("entries"),
        F.sum("paid").alias("paid"),
        F.max_by("estimate", F.when(is_estimate(), F.col("position"))).alias(
            "estimate"
        ),
    )
    closing_balances = page_totals.withColumns(
        _running_balances(Window.partitionBy(*CLAIM_KEY).orderBy("page"))
    )
    return [paged_entries, closing_balances.withColumn("page", F.col("page") + 1)]
