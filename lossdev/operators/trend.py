"""Estimate the annual severity trend (growth in average claim cost) from a portfolio's experience years."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import strict_sum, safe_divide
from lossdev.functions.money import to_money_total, sum_money
from lossdev.operators.development import at_age
from lossdev.operators.ranking import order_statistics
from lossdev.operators.relational import explode_rows
from lossdev.operators.reserving import project_reserves, with_a_priori
from lossdev.operators.skew import skew_aware_join
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.scratch import materialise
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY, PORTFOLIO_KEY


def fitted_growth(severity: Column, window: WindowSpec | None = None) -> Column:
    """Return an aggregate for annual severity growth from a log-linear regression; null with fewer than two points."""
    slope = F.regr_slope(F.log(severity), F.col("accident_year"))
    return F.expm1(slope if window is None else slope.over(window))


def with_estimated_trend(experience: DataFrame) -> DataFrame:
    """Add ``common_maturity``, each experience year's ``severity`` at that age, and the group's ``estimated_trend``.

    Years are compared at the latest development age they have all reached. Otherwise, older years would show higher
    severity simply because they have had longer to develop.
    """
    in_period = F.col("in_experience_period")
    latest_age = F.max("latest_dev_age_months").over(
        Window.partitionBy(*PORTFOLIO_KEY, "accident_year")
    )
    paid = at_age(F.col("paid_by_age"), F.col("common_maturity"))
    return (
        experience.withColumn("common_maturity", F.when(in_period, latest_age))
        .withColumn(
            "common_maturity",
            F.min("common_maturity").over(Window.partitionBy(*PORTFOLIO_KEY)),
        )
        .withColumn("severity", F.when(in_period, safe_divide(paid, "claim_count")))
        .withColumn(
            "estimated_trend",
            fitted_growth(F.col("severity"), Window.partitionBy(*GROUP_KEY)),
        )
    )


def severity_trend(cohort_trends: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_estimated_trend` to one row per group."""
    return cohort_trends.groupBy(*GROUP_KEY).agg(
        F.max("common_maturity").alias("common_maturity"),
        F.count("severity").cast("int").alias("point_count"),
        F.max("estimated_trend").alias("estimated_trend"),
    )


def trimmed_severity_trend(
    cohort_trends: DataFrame, payments: DataFrame, percentile: int = 99
) -> DataFrame:
    """Refit the severity trend with each claim capped at an exact percentile of its group's claims.

    Claims without payments count towards the percentile but need no rows, since its rank is counted from the top.

    Args:
        cohort_trends: The output of :func:`with_estimated_trend`. Read twice.
    """
    cutoff_year = (
        F.col("accident_year") + (F.col("common_maturity") / 12).cast("int") - 1
    )
    group_claim_count = F.sum("claim_count").over(Window.partitionBy(*GROUP_KEY))
    count_above_cap = F.call_function(
        "div", group_claim_count * (100 - percentile), F.lit(100)
    )
    trend_points = cohort_trends.filter(F.col("severity").isNotNull()).select(
        *COHORT_KEY,
        "claim_count",
        cutoff_year.alias("cutoff_year"),
        count_above_cap.alias("places_above_cap")
    )
    claim_paid = materialise(
        skew_aware_join(payments, trend_points, COHORT_KEY)
        .filter(F.year("transaction_date") <= F.col("cutoff_year"))
        .groupBy("claim_id", *COHORT_KEY, "claim_count", "places_above_cap")
        .agg(sum_money("amount").alias("paid"))
        .drop("claim_id")
    )
    cap_rank = {
        "cap_amount": lambda paid_claim_count: paid_claim_count
        - F.col("places_above_cap")
    }
    caps = order_statistics(
        claim_paid, [*GROUP_KEY, "places_above_cap"], "paid", cap_rank
    )
    trimmed_trends = (
        skew_aware_join(
            claim_paid,
            caps.select(*GROUP_KEY, to_money_total("cap_amount").alias("cap_amount")),
            GROUP_KEY,
        )
        .groupBy(*COHORT_KEY, "claim_count", "cap_amount")
        .agg(
            F.count_if(F.col("paid") > F.col("cap_amount")).alias("capped_claims"),
            safe_divide(F.sum(F.least("paid", "cap_amount")), "claim_count").alias(
                "severity"
            ),
        )
        .groupBy(*GROUP_KEY, "cap_amount")
        .agg(
            F.sum("capped_claims").alias("capped_claims"),
            fitted_growth(F.col("severity")).alias("trimmed_trend"),
        )
    )
    return (
        severity_trend(cohort_trends)
        .join(trimmed_trends, GROUP_KEY, "left")
        .withColumn("capped_claims", F.coalesce("capped_claims", F.lit(0)))
        .select(
            *GROUP_KEY,
            "cap_amount",
            "capped_claims",
            "estimated_trend",
            "trimmed_trend"
        )
    )


def explode_trend_variants(
    cohorts: DataFrame, trends: Mapping[str, Column | float]
) -> DataFrame:
    """Return one row per cohort and named ``variant``, with ``loss_trend`` set to that variant's value."""
    variants = explode_rows(
        *[
            {"variant": name, "_trend": F.lit(trend).cast("double")}
            for name, trend in trends.items()
        ]
    )
    return (
        cohorts.select("*", variants)
        .drop("loss_trend")
        .withColumnRenamed("_trend", "loss_trend")
    )


def trend_variants(
    cohorts: DataFrame,
    trends: Mapping[str, Column | float],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project each group's ultimate and reserve under several loss trends in a single query plan."""
    priced_cohorts = with_a_priori(
        explode_trend_variants(cohorts, trends), settings, by=["variant"]
    )
    return (
        project_reserves(priced_cohorts, settings=settings)
        .groupBy(*GROUP_KEY, "variant", "method", "scenario")
        .agg(
            F.max("loss_trend").alias("loss_trend"),
            strict_sum("ultimate").alias("ultimate"),
            strict_sum("reserve").alias("reserve"),
        )
    )
