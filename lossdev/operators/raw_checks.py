"""The fifteen data quality checks on a raw extract, and their evaluation against known defects.

The checks are report-only. They run on the raw data, before any cleaning, and do not modify it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false, safe_divide
from lossdev.operators import checks, outliers
from lossdev.operators.ledger import (
    HotSpots,
    is_payment,
    with_dedup_rank,
    parse_amounts,
)
from lossdev.operators.premium import cohort_key
from lossdev.operators.relational import create_literal_df, union_all
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.tables import Source
from lossdev.vocabulary import CLOSED, ESTIMATE, GROUP_KEY, OPEN, PAYMENT

# Maps each check to its table and the defect type it targets.
CHECKS = {
    "claim_id_unique": ("claims_header", None),
    "rating_group_not_null": ("claims_header", "missing_rating_group"),
    "rating_group_valid_set": ("claims_header", None),
    "report_date_not_null": ("claims_header", "missing_report_date"),
    "status_valid_set": ("claims_header", None),
    "earned_premium_not_null": ("earned_premium", "missing_value"),
    "earned_premium_positive": ("earned_premium", None),
    "rate_change_plausible_band": ("rate_changes", "magnitude_error"),
    "transaction_type_valid_set": ("claims_transactions", None),
    "amount_is_numeric": ("claims_transactions", "text_placeholder"),
    "no_orphan_claim_id": ("claims_transactions", "orphan_claim_id"),
    "payment_amount_positive": ("claims_transactions", "negative_payment"),
    "no_date_violations": ("claims_transactions", "date_out_of_bounds"),
    "no_duplicate_transactions": ("claims_transactions", "duplicate_transaction"),
    "payment_log_zscore_bounded": ("claims_transactions", "decimal_point_error"),
}


def findings(source: Source, settings: Settings = DEFAULTS) -> DataFrame:
    """Run all checks and return each flagged key with its failing row count and contribution to the check's total.

    ``unexpected_count`` equals ``row_count`` except for duplicate transactions, where each duplicate set counts once.
    """
    headers = source("claims_header")
    staged_df = parse_amounts(source("claims_transactions"))
    premium_checks = {
        "earned_premium_not_null": checks.is_missing("earned_premium_000"),
        "earned_premium_positive": checks.is_out_of_range(
            "earned_premium_000", above=0
        ),
    }
    band = settings.rate_band
    rate_checks = {
        "rate_change_plausible_band": checks.is_out_of_range("rate_change", -band, band)
    }
    findings_df = union_all(
        [
            _check_headers(headers, settings),
            _check_ledger(staged_df, headers, settings),
            checks.count_failures_by_key(
                source("earned_premium"), cohort_key(), premium_checks
            ),
            checks.count_failures_by_key(
                source("rate_changes"), cohort_key(), rate_checks
            ),
        ]
    )
    table_by_check = F.create_map(
        *[F.lit(item) for name, (table, _) in CHECKS.items() for item in (name, table)]
    )
    return findings_df.select(
        "check_name",
        table_by_check[F.col("check_name")].alias("table_name"),
        "record_key",
        "row_count",
        F.coalesce("unexpected_count", "row_count").alias("unexpected_count"),
    )


def summarise_findings(findings_df: DataFrame) -> DataFrame:
    """Return one summary row per check, including checks with no failures."""
    failure_count = F.coalesce(F.sum("unexpected_count"), F.lit(0))
    return (
        union_all([findings_df, _build_check_catalogue(findings_df.sparkSession)])
        .groupBy("check_name", "table_name")
        .agg(
            (failure_count == 0).alias("success"),
            failure_count.alias("unexpected_count"),
        )
    )


def score(findings_df: DataFrame, defect_log_df: DataFrame) -> DataFrame:
    """Compute recall and precision over distinct keys for each check that targets a defect type."""
    issue_by_check = {name: issue for name, (_, issue) in CHECKS.items() if issue}
    issue_map = F.create_map(
        *[F.lit(item) for pair in issue_by_check.items() for item in pair]
    )
    flagged_df = findings_df.withColumns(
        {"issue_type": issue_map[F.col("check_name")], "is_flagged": F.lit(True)}
    )
    injected_df = defect_log_df.select(
        "issue_type", "record_key", F.lit(True).alias("is_planted")
    )
    counts_df = (
        union_all([flagged_df, injected_df])
        .groupBy("issue_type", "record_key")
        .agg(
            F.bool_or("is_planted").alias("is_planted"),
            F.bool_or("is_flagged").alias("is_flagged"),
        )
        .groupBy("issue_type")
        .agg(
            F.count_if("is_planted").alias("true_count"),
            F.count_if("is_flagged").alias("flagged_count"),
            F.count_if(F.col("is_planted") & F.col("is_flagged")).alias(
                "true_positives"
            ),
        )
    )
    return (
        _build_check_catalogue(findings_df.sparkSession)
        .dropna(subset=["issue_type"])
        .join(counts_df, "issue_type", "left")
        .fillna(0)
        .select(
            "check_name",
            "issue_type",
            "true_count",
            "flagged_count",
            "true_positives",
            F.round(safe_divide("true_positives", "true_count"), 2).alias("recall"),
            F.round(safe_divide("true_positives", "flagged_count"), 2).alias(
                "precision"
            ),
        )
    )


def has_invalid_date(settings: Settings = DEFAULTS) -> Column:
    """Flag ledger rows with ``has_header`` set that are dated after the valuation or before the raw report date."""
    txn_date = F.col("transaction_date")
    return null_as_false(
        F.col("has_header")
        & ((txn_date > settings.valuation_date) | (txn_date < F.col("report_date")))
    )


def _build_check_catalogue(spark: SparkSession) -> DataFrame:
    rows = [
        {"check_name": name, "table_name": table, "issue_type": issue}
        for name, (table, issue) in CHECKS.items()
    ]
    return create_literal_df(spark, *rows)


def _check_headers(headers: DataFrame, settings: Settings) -> DataFrame:
    row_checks = {
        "rating_group_not_null": checks.is_missing("rating_group"),
        "rating_group_valid_set": checks.is_not_in_set(
            "rating_group", settings.rating_groups
        ),
        "report_date_not_null": checks.is_missing("report_date"),
        "status_valid_set": checks.is_not_in_set("status", [OPEN, CLOSED]),
    }
    duplicates_df = checks.find_duplicate_keys(headers, ["claim_id"]).select(
        F.lit("claim_id_unique").alias("check_name"),
        F.col("claim_id").alias("record_key"),
        "row_count",
    )
    return checks.count_failures_by_key(
        headers, F.col("claim_id"), row_checks
    ).unionByName(duplicates_df)


def _check_ledger(
    staged_df: DataFrame, headers: DataFrame, settings: Settings
) -> DataFrame:
    """Run the seven ledger checks, sharing one shuffle and one join to the headers and their baselines.

    Every row in a duplicate set is flagged, but only the first counts towards ``unexpected_count``.
    """
    hot_spots = HotSpots.measure(staged_df)
    claims_df = headers.select("claim_id", *GROUP_KEY, "report_date")
    baselines_df = outliers.payment_baselines(staged_df, claims_df)
    claim_lookup_df = outliers.with_baselines(claims_df, baselines_df).withColumn(
        "has_header", F.lit(True)
    )
    row_checks = {
        "transaction_type_valid_set": checks.is_not_in_set(
            "transaction_type", [PAYMENT, ESTIMATE]
        ),
        "amount_is_numeric": F.col("amount_raw").isNotNull()
        & checks.is_missing("amount_numeric"),
        "no_orphan_claim_id": ~null_as_false(F.col("has_header")),
        "payment_amount_positive": is_payment()
        & checks.is_out_of_range("amount_numeric", above=0),
        "no_date_violations": has_invalid_date(settings),
        "no_duplicate_transactions": F.col("has_copies"),
        "payment_log_zscore_bounded": outliers.is_positive_payment()
        & outliers.is_outlier(outliers.log_z(), settings),
    }
    is_counted = (F.col("check_name") != "no_duplicate_transactions") | (
        F.col("dedup_rank") == 1
    )
    joined_df = hot_spots.claims.join(
        with_dedup_rank(staged_df, hot_spots), claim_lookup_df, "left"
    )
    unexpected_count = F.count_if(is_counted).alias("unexpected_count")
    return checks.count_failures_by_key(
        joined_df, F.col("transaction_id"), row_checks, unexpected_count
    )
