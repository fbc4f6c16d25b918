"""Claim header cleaning: deduplicate claims, label missing rating groups and impute missing report dates.

Rows that share a ``claim_id`` are exact duplicates, so ``distinct`` on any columns that include it returns one row
per claim.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.operators.relational import join_null_safe, aggregate_by_grain, union_all
from lossdev.operators.skew import LANE
from lossdev.session import get_shuffle_partitions
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY, PORTFOLIO_KEY, UNCLASSIFIED

CLEAN_COLUMNS = [
    "claim_id",
    "portfolio_id",
    "rating_group",
    "rating_group_was_missing",
    "accident_year",
    "accident_date",
    "report_date",
    "report_date_was_imputed",
    "close_date",
    "status",
]


def label_unclassified(headers: DataFrame) -> DataFrame:
    """Fill null rating groups with ``Unclassified`` and flag them. Groups are never inferred."""
    group = F.col("rating_group")
    return headers.withColumns(
        {
            "rating_group_was_missing": group.isNull(),
            "rating_group": F.coalesce(group, F.lit(UNCLASSIFIED)),
        }
    )


def is_classified() -> Column:
    """True for rows with a classified rating group. Only these rows appear in reports."""
    return F.col("rating_group") != UNCLASSIFIED


def median_report_lag(headers: DataFrame) -> DataFrame:
    """Compute the exact median report lag in days per raw rating group and per portfolio (with a null group)."""
    lags = _report_lags(headers.filter(F.col("report_date").isNotNull()))
    aggregates = F.count("*").alias("claim_count"), F.median("lag_days").alias(
        "median_lag_days"
    )
    medians = aggregate_by_grain(
        lags, {"group": GROUP_KEY, "portfolio": PORTFOLIO_KEY}, *aggregates
    )
    return medians.filter(
        (F.col("grain") == "portfolio") | F.col("rating_group").isNotNull()
    ).drop("grain")


def count_claims_by_lag(claims: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count claims by raw rating group and report lag in days. Expects one row per claim."""
    return claims.groupBy(*GROUP_KEY, _lag_days(), *extra_keys).agg(
        F.count("*").alias("claims")
    )


def median_lag_with_fallback(claims: Column) -> Column:
    """Return the group's median lag, falling back to the portfolio's, rounded half to even.

    Applies to the output of :func:`count_claims_by_lag`. Lags are whole days, so even the largest portfolio has
    only a few hundred such rows per group.
    """
    median = F.percentile("lag_days", F.lit(0.5), claims)
    group_median, portfolio_median = (
        median.over(Window.partitionBy(*keys)) for keys in (GROUP_KEY, PORTFOLIO_KEY)
    )
    return F.bround(
        F.coalesce(
            F.when(F.col("rating_group").isNotNull(), group_median), portfolio_median
        )
    ).cast("int")


def impute_report_dates(
    headers: DataFrame, full_lag_counts: DataFrame | None = None
) -> DataFrame:
    """Deduplicate claims, then impute missing report dates using :func:`median_lag_with_fallback` and flag them.

    The headers are shuffled once. Only claims without a date are joined, with a salt that spreads each group across
    all tasks. They are counted by salt alongside the lags, so a group's median is replicated only to the salt
    buckets that need it.

    Args:
        full_lag_counts: The output of :func:`count_claims_by_lag` for all claims in these portfolios, if
            ``headers`` is only a subset.
    """
    is_undated = F.col("report_date").isNull()
    num_salts = get_shuffle_partitions(headers.sparkSession)
    salt = F.when(is_undated, F.pmod(F.hash("claim_id"), F.lit(num_salts))).alias(LANE)
    # A filter on an aggregate cannot be pushed down to the scan, so all three uses of the claims reuse one shuffle.
    claims = headers.groupBy(headers.drop("report_date").columns).agg(
        F.max("report_date").alias("report_date")
    )
    counts = count_claims_by_lag(claims, salt)
    if full_lag_counts is not None:
        counts = union_all([counts.filter(F.col("lag_days").isNull()), full_lag_counts])
    lags = counts.repartition(*PORTFOLIO_KEY).select(
        *GROUP_KEY, LANE, median_lag_with_fallback(F.col("claims")).alias("lag")
    )
    undated = join_null_safe(
        claims.filter(is_undated).select("*", salt),
        lags.dropna(subset=LANE),
        [*GROUP_KEY, LANE],
    )
    imputed = undated.withColumn("report_date", F.date_add("accident_date", "lag"))
    return union_all(
        df.select(*headers.columns, F.lit(was_imputed).alias("report_date_was_imputed"))
        for df, was_imputed in ((claims.filter(~is_undated), False), (imputed, True))
    )


def clean_headers(
    headers: DataFrame, full_lag_counts: DataFrame | None = None
) -> DataFrame:
    """Return one cleaned row per claim. Extra columns pass through, so drop any unneeded ones first."""
    return label_unclassified(impute_report_dates(headers, full_lag_counts))


def claim_cohorts(headers: DataFrame) -> DataFrame:
    """Return each claim's cleaned cohort, skipping imputation for steps that do not need dates."""
    return label_unclassified(headers.select("claim_id", *COHORT_KEY).distinct()).drop(
        "rating_group_was_missing"
    )


def cohort_claim_counts(claims: DataFrame) -> DataFrame:
    """Count claims per cohort, including unpaid ones. Expects one row per claim."""
    return claims.groupBy(*COHORT_KEY).agg(F.count("*").alias("claim_count"))


def _report_lags(headers: DataFrame) -> DataFrame:
    """Return the days from accident to report for each claim.

    An exact median keeps a count per distinct value and partially aggregates before the shuffle. Lags are whole
    days, so the aggregation buffer holds only a few hundred values even for the largest portfolio.
    """
    return headers.select("claim_id", *GROUP_KEY, _lag_days()).distinct()


def _lag_days() -> Column:
    return F.datediff("report_date", "accident_date").alias("lag_days")
