"""Data quality exception log covering every record excluded or repaired during cleaning."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.operators.premium import cohort_key
from lossdev.operators.relational import (
    create_literal_df,
    aggregate_by_grain,
    union_all,
)

# Message template for each rule. Placeholders refer to columns of the record.
MESSAGE_TEMPLATES = {
    "orphan_claim_id": "excluded, claim_id={claim_id} not found in claims_header",
    "non_numeric_amount": "excluded, amount_raw={amount_raw} is not numeric",
    "negative_or_zero_payment": "excluded, non-positive payment amount_raw={amount_raw}",
    "date_out_of_bounds": "excluded, transaction_date={transaction_date} is out of bounds",
    "duplicate_transaction": (
        "excluded, duplicate of claim_id={claim_id}, transaction_date={transaction_date}, "
        "transaction_type={transaction_type}, amount_raw={amount_raw}"
    ),
    "rating_group_missing": "relabelled Unclassified",
    "report_date_imputed": "imputed report_date={report_date}",
    "earned_premium_missing": "interpolated earned_premium_000={earned_premium_000}",
    "rate_change_magnitude_corrected": "corrected rate_change={rate_change}",
}

# Map each repair rule to its flag column.
HEADER_REPAIRS = {
    "rating_group_missing": "rating_group_was_missing",
    "report_date_imputed": "report_date_was_imputed",
}
PREMIUM_REPAIRS = {
    "earned_premium_missing": "earned_premium_was_missing",
    "rate_change_magnitude_corrected": "rate_change_was_corrected",
}
REPAIRS = {**HEADER_REPAIRS, **PREMIUM_REPAIRS}


def exception_log(
    quarantine: DataFrame, claims: DataFrame, repaired_premium: DataFrame
) -> DataFrame:
    """Build the log with one row per quarantined transaction and per repair, each with a readable reason.

    A message is null if any of its placeholders is null, except that a missing amount is rendered as ``null``.
    """
    excluded = quarantine.withColumn(
        "amount_raw", F.coalesce("amount_raw", F.lit("null"))
    )
    premium = repaired_premium.withColumns(
        {
            "earned_premium_000": F.round("earned_premium_000", 1),
            "rate_change": F.round("rate_change", 6),
        }
    )
    exclusion_rules = [rule for rule in MESSAGE_TEMPLATES if rule not in REPAIRS]
    return union_all(
        [
            _build_log_entries(
                excluded,
                "claims_transactions",
                F.col("transaction_id"),
                exclusion_rules,
            ),
            _build_log_entries(
                _explode_repairs(claims, HEADER_REPAIRS),
                "claims_header",
                F.col("claim_id"),
                list(HEADER_REPAIRS),
            ),
            _build_log_entries(
                _explode_repairs(premium, PREMIUM_REPAIRS),
                "premium_rate",
                cohort_key(),
                list(PREMIUM_REPAIRS),
            ),
        ]
    )


def exception_summary(log: DataFrame) -> DataFrame:
    """Count exceptions and distinct records by table and rule, by table, by rule and overall."""
    grains = {
        "table_rule": ["source_table", "rule_name"],
        "table": ["source_table"],
        "rule": ["rule_name"],
        "all": [],
    }
    records = log.withColumn("record", F.struct("source_table", "record_key"))
    counts = aggregate_by_grain(
        records,
        grains,
        F.count("*").alias("exception_count"),
        F.count_distinct("record").alias("record_count"),
    )
    # Grouping sets return no rows for an empty log, so seed the overall row to report zero counts.
    seed = create_literal_df(log.sparkSession, {"grain": "all"})
    return (
        union_all([counts, seed])
        .groupBy("grain", "source_table", "rule_name")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("exception_count", "record_count")
            ]
        )
    )


def _explode_repairs(df: DataFrame, repair_flags: dict[str, str]) -> DataFrame:
    applied_rules = F.array(
        *[F.when(F.col(flag), rule) for rule, flag in repair_flags.items()]
    )
    repaired = df.filter(" OR ".join(repair_flags.values()))
    return repaired.withColumn("rule_name", F.explode(F.array_compact(applied_rules)))


def _build_log_entries(
    df: DataFrame, table: str, key: Column, rules: list[str]
) -> DataFrame:
    detail = F.coalesce(
        *[
            F.when(F.col("rule_name") == rule, _format_message(MESSAGE_TEMPLATES[rule]))
            for rule in rules
        ]
    )
    return df.select(
        F.lit(table).alias("source_table"),
        key.alias("record_key"),
        "rule_name",
        detail.alias("detail"),
    )


def _format_message(template: str) -> Column:
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)
