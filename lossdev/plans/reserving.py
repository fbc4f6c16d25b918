"""Queries for reserve projection, stress testing and cover valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.book import Book
from lossdev.jobs.quality import report
from lossdev.operators import (
    bootstrap,
    cover,
    development,
    premium,
    reserving,
    stress,
    trend,
)
from lossdev.operators.roll_forward import roll_forward
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.layout import label_source
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store
from lossdev.vocabulary import ASSUMED, COHORT_KEY, ESTIMATED, GROUP_KEY


def reserve_results(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Compute ultimates, reserves and ratios per reserved cohort for three methods under base and stress scenarios.

    Groups that cannot be projected are returned with null results, and are also logged and written to the store.
    """
    book = Book.open(spark, folder, settings)
    projected = book.using(
        priced=materialise(book.priced.drop("paid_by_age"))
    ).projected
    report(
        Store.at(spark, store_root),
        "projection_gaps",
        reserving.projection_gaps(projected),
    )
    return reserving.reserve_results(projected)


def reserve_roll_forward(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the base reserve change since the prior year-end into payments, new accident year and prior-year development."""
    book = Book.open(spark, folder, settings)
    return roll_forward(
        book.a_year_earlier().projected, book.projected, settings.latest_year
    )


def projection_gaps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the groups that cannot be fully projected and their missing inputs."""
    return reserving.projection_gaps(Book.open(spark, folder, settings).projected)


def chain_ladder(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project each reserved cohort's ultimate using the paid chain ladder method."""
    cohorts = development.collapse_to_cohorts(
        Book.open(spark, folder, settings).reserved_triangle, settings
    )
    return development.chain_ladder(cohorts, settings)


def on_level_premium(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate each year's premium at the latest year's rates and add the factor that trends its losses to that year."""
    book = Book.open(spark, folder, settings)
    loss_trend = F.lit(book.parameters["loss_trend"]).cast("double")
    return book.on_level.withColumn(
        "trend_factor", premium.trend_factor(loss_trend, settings)
    )


def reserving_context(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the inputs shared by all methods and scenarios for each reserved cohort."""
    return Book.open(spark, folder, settings).priced.select(
        *COHORT_KEY,
        "latest_dev_age_months",
        "paid_to_date",
        "cdf",
        "on_level_premium",
        "trend_factor",
        "in_experience_period",
        "mature_claim_count",
        "credibility_z",
    )


def a_priori_loss_ratio(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the credibility-weighted blend of each group's experience and plan loss ratios."""
    metrics = [
        "mature_claim_count",
        "credibility_z",
        "experience_indication",
        "plan_loss_ratio",
        "elr",
    ]
    return (
        Book.open(spark, folder, settings)
        .priced.groupBy(*GROUP_KEY)
        .agg(*[F.max(name).alias(name) for name in metrics])
    )


def severity_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each group's annual growth in average claim cost from its portfolio's oldest accident years."""
    return trend.severity_trend(Book.open(spark, folder, settings).trended)


def trimmed_severity_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the severity trend with and without a large-loss cap, which stops a single claim from driving it."""
    book = Book.open(spark, folder, settings)
    book = book.using(
        payments=materialise(book.payments.drop("amount_raw", "transaction_type"))
    )
    trended = materialise(
        book.trended.select(
            *COHORT_KEY, "claim_count", "common_maturity", "severity", "estimated_trend"
        )
    )
    return trend.trimmed_severity_trend(trended, book.payments)


def trend_variants(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    override: float = 0.06,
) -> DataFrame:
    """Compute each group's reserves under the assumed loss trend, ``override`` and the trend estimated from its claims."""
    context = trend.with_estimated_trend(Book.open(spark, folder, settings).context)
    trends = {
        ASSUMED: F.col("loss_trend"),
        "Override": override,
        ESTIMATED: F.col("estimated_trend"),
    }
    return trend.trend_variants(context, trends, settings)


def stress_grid(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each portfolio's reserve by method over a grid of tail factors and inflation shocks."""
    return stress.stress_grid(
        Book.open(spark, folder, settings).priced, settings=settings
    )


def reserve_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the three reserving methods against actual ultimate claim costs."""
    outcomes = label_source(spark, folder)("claim_outcomes")
    return stress.reserve_backtest(
        Book.open(spark, folder, settings).projected, outcomes
    )


def bootstrap_reserve_range(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    replicates: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Resample claims to estimate each portfolio's reserve range and the probability of a cover recovery."""
    book = Book.open(spark, folder, settings)
    claims = materialise(
        bootstrap.claim_development(book.claim_cohorts, book.payments, settings)
    )
    cohorts = bootstrap.resample_cohorts(claims, replicates, seed, settings)
    reserves = bootstrap.replicate_reserves(
        cohorts, replicates, book.basis, book.on_level, settings
    )
    return bootstrap.reserve_range(reserves)


def cover_valuation(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store_root: str | None = None,
) -> DataFrame:
    """Value each portfolio's cover by booking method, at the assumed stress and at the inflation that exhausts it.

    Covers that cannot be valued or have no breakeven are logged and written to the store.
    """
    covers = materialise(Book.open(spark, folder, settings).covers)
    report(Store.at(spark, store_root), "cover_gaps", cover.cover_gaps(covers))
    return cover.cover_valuation(covers)


def cover_gaps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the covers that cannot be valued or have no breakeven, with the reason for each."""
    return cover.cover_gaps(Book.open(spark, folder, settings).covers)


def cover_recovery_curve(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each cover's recovery for inflation shocks from 0 to 20 percent."""
    return cover.recovery_curve(Book.open(spark, folder, settings).covers)


def breakeven_tail(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the tail factor that would exhaust each cover with no inflation shock."""
    return cover.breakeven_tail(Book.open(spark, folder, settings).projected)
