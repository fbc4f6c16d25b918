"""Reconciliation controls for ledger row counts and paid amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false
from lossdev.functions.money import to_money_total, sum_money
from lossdev.operators.development import collapse_to_cohorts, filter_reserved_groups
from lossdev.operators.ledger import (
    HotSpots,
    fails_entry_rule,
    flag_distinct_entries,
    is_payment,
)
from lossdev.operators.relational import union_all
from lossdev.operators.triangles import first_cell_year, last_cell_year, paid_triangle
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY, PORTFOLIO_KEY


def ledger_by_year(
    staged_df: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate raw, valid and quarantined row counts and payments by cohort and transaction year."""
    is_valid = ~fails_entry_rule()
    amount = F.when(is_payment(), F.col("amount_numeric"))
    quarantined_count = F.col("copies") - is_valid.cast("int")
    return (
        flag_distinct_entries(staged_df, claims, settings)
        .groupBy(
            *COHORT_KEY, F.trunc("transaction_date", "year").alias("transaction_date")
        )
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.count_if(is_valid).alias("valid_rows"),
            F.sum(quarantined_count).alias("quarantined_rows"),
            sum_money(amount * F.col("copies")).alias("raw_paid"),
            sum_money(amount * quarantined_count).alias("quarantined_paid"),
            F.sum(F.when(is_valid, amount)).alias("amount"),
        )
    )


def ledger_reconciliation(
    yearly_df: DataFrame, assumptions_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each portfolio's raw paid total into quarantined, unreserved, outside-triangle and reserved amounts.

    Orphan transactions are reported under a null portfolio. The reserved amount comes from the triangle rather than
    being derived as the remainder, so comparing the sum of the parts with the total is an independent check.

    Args:
        yearly_df: The result of :func:`ledger_by_year`; it is read twice.
    """
    triangle_df = paid_triangle(yearly_df.filter(F.col("amount").isNotNull()), settings)
    diagonal_df = filter_reserved_groups(
        collapse_to_cohorts(triangle_df, settings), assumptions_df
    ).select(*PORTFOLIO_KEY, "paid_to_date")
    flagged_df = yearly_df.join(
        assumptions_df.select(*GROUP_KEY, F.lit(True).alias("is_reserved")),
        GROUP_KEY,
        "left",
    )
    is_reserved = null_as_false(F.col("is_reserved"))
    is_outside_triangle = first_cell_year(
        F.col("transaction_date"), settings
    ) > last_cell_year(settings)
    return (
        union_all([flagged_df, diagonal_df])
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("raw_rows", "valid_rows", "quarantined_rows")
            ],
            *[sum_money(name).alias(name) for name in ("raw_paid", "quarantined_paid")],
            sum_money("amount", ~is_reserved).alias("unreserved_paid"),
            sum_money("amount", is_reserved & is_outside_triangle).alias(
                "outside_triangle_paid"
            ),
            sum_money("paid_to_date").alias("reserved_paid"),
        )
    )


def imputation_side_effects(
    staged_df: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each claim with an imputed report date, summarise the otherwise valid rows rejected for preceding it.

    Duplicate entries share a claim ID, so the ledger can be filtered to these claims before deduplication.
    """
    imputed_claims_df = claims.filter("report_date_was_imputed")
    hot_spots = HotSpots.measure(staged_df)
    matched_df = hot_spots.claims.join(
        staged_df, imputed_claims_df.select("claim_id"), "left_semi"
    )
    txn_date = F.col("transaction_date")
    is_too_early = (txn_date < F.col("report_date")) & (
        txn_date <= settings.valuation_date
    )
    rejected_totals_df = (
        flag_distinct_entries(matched_df, imputed_claims_df, settings, hot_spots)
        .filter(
            is_too_early
            & ~F.col("is_non_numeric")
            & ~F.col("is_negative_or_zero_payment")
        )
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("lost_rows"),
            F.sum(F.when(is_payment(), F.col("amount_numeric"))).alias("lost_paid"),
            F.max(F.datediff("report_date", txn_date)).alias("max_days_early"),
        )
    )
    return imputed_claims_df.join(rejected_totals_df, "claim_id", "left").select(
        "claim_id",
        *GROUP_KEY,
        "report_date",
        F.coalesce("lost_rows", F.lit(0)).alias("lost_rows"),
        to_money_total("lost_paid").alias("lost_paid"),
        "max_days_early",
    )
