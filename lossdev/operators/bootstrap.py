"""Estimate reserve ranges with a claim-level Poisson bootstrap.

Each replicate gives every claim a Poisson(1) weight instead of sampling from a list, so no task needs a whole
portfolio. The replicate id is an extra grouping key in the standard reserving plan; replicate 0 is the original data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import strict_sum
from lossdev.functions.dates import development_age
from lossdev.functions.draws import uniform_to_poisson, uniform
from lossdev.operators import reserving
from lossdev.operators.cover import PRICE_TERMS, recovery, with_layer
from lossdev.operators.development import at_age, group_ldfs, with_cdf
from lossdev.operators.relational import union_all
from lossdev.operators.skew import Crowding, estimate_task_count
from lossdev.operators.triangles import first_cell_year, last_cell_year
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.scratch import materialise
from lossdev.vocabulary import CLAIM_KEY, COHORT_KEY, GROUP_KEY, PORTFOLIO_KEY

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def claim_development(
    claims: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per claim with its cumulative paid amount at each development age (``paid_12``, ``paid_24``, ...).

    Claims without payments are included. Sums are doubles, since resampled totals do not need exact decimal precision.
    """
    payment_age = development_age(
        F.col("accident_year").cast("long"),
        first_cell_year(F.col("transaction_date"), settings),
    )
    aged_payments = payments.select(
        *CLAIM_KEY,
        *COHORT_KEY,
        payment_age.alias("paid_at"),
        F.col("amount").cast("double"),
    )
    paid_sums = [
        F.sum(F.when(F.col("paid_at") <= age, F.col("amount"))).alias(f"paid_{age}")
        for age in settings.ages
    ]
    return (
        union_all([aged_payments, claims.select(*CLAIM_KEY, *COHORT_KEY)])
        .groupBy(*CLAIM_KEY, *COHORT_KEY)
        .agg(*paid_sums)
    )


def resample_cohorts(
    development: DataFrame,
    num_replicates: int,
    seed: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the cohort rows and claim counts for every replicate. ``development`` is scanned several times.

    A non-skewed cohort's claims are co-located in one partition, so its replicates are aggregated without a shuffle.
    A skewed cohort spans many partitions. The partition count scales with the number of aggregation groups, which
    bounds the work per task.
    """
    claims = development.withColumn("ticket", F.xxhash64("claim_id"))
    cohort_count = claims.agg(F.approx_count_distinct(F.xxhash64(*COHORT_KEY))).first()[
        0
    ]
    num_partitions = estimate_task_count(
        claims.sparkSession, cohort_count * (num_replicates + 1)
    )
    non_skewed, *skewed = Crowding.measure(claims, COHORT_KEY).gather(
        claims, num_partitions
    )
    subsets = [
        non_skewed,
        *[
            subset.repartitionByRange(num_partitions, *COHORT_KEY, "ticket")
            for subset in skewed
        ],
    ]
    return union_all(
        _resample_claims(subset, num_replicates, seed, settings) for subset in subsets
    )


def _resample_claims(
    claims: DataFrame, num_replicates: int, seed: int, settings: Settings
) -> DataFrame:
    weight = F.col("weight")
    latest_age = F.col("latest_dev_age_months")
    weighted_sums = [
        F.sum(weight * F.col(f"paid_{age}")).alias(f"paid_{age}")
        for age in settings.ages
    ]
    return (
        claims.sortWithinPartitions(*COHORT_KEY)
        .select("*", _explode_replicate_ids(num_replicates))
        .withColumn("draw", uniform(seed, "ticket", "replicate"))
        .withColumn(
            "weight",
            F.when(F.col("replicate") == 0, 1).otherwise(
                uniform_to_poisson(F.col("draw"))
            ),
        )
        .filter(weight > 0)
        .groupBy("replicate", *COHORT_KEY)
        .agg(F.sum(weight).alias("claim_count"), *weighted_sums)
        .withColumn(
            "latest_dev_age_months",
            development_age(F.col("accident_year"), last_cell_year(settings)),
        )
        .withColumn(
            "paid_by_age",
            F.array(
                *[
                    F.when(latest_age >= age, F.col(f"paid_{age}"))
                    for age in settings.ages
                ]
            ),
        )
        .withColumn("paid_to_date", at_age(F.col("paid_by_age"), latest_age))
        .select(
            "replicate",
            *COHORT_KEY,
            "claim_count",
            "latest_dev_age_months",
            "paid_by_age",
            "paid_to_date",
        )
    )


def replicate_reserves(
    cohorts: DataFrame,
    num_replicates: int,
    basis: DataFrame,
    on_level: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the base reserve for each replicate, portfolio and method.

    In a sparse group, a replicate may sample none of the claims needed for a development factor or the experience
    indication. That value then falls back to the original data, so a replicate can be projected whenever the original
    can. A replicate that samples no paid claims from a portfolio has a reserve of zero for that portfolio.
    """
    replicate_key = ["replicate"]
    original = materialise(cohorts.filter(F.col("replicate") == 0))
    num_partitions = estimate_task_count(
        cohorts.sparkSession, original.count() * (num_replicates + 1)
    )
    original_context = reserving.build_reserving_context(
        original, basis, on_level, settings
    )
    fallbacks = reserving.with_a_priori(original_context, settings).select(
        *GROUP_KEY,
        group_ldfs(settings).alias("book_ldfs"),
        F.col("experience_indication").alias("book_indication"),
    )
    basis_with_fallbacks = basis.join(fallbacks.dropDuplicates(GROUP_KEY), GROUP_KEY)
    cohort_terms = reserving.with_premium(original.select(*COHORT_KEY), on_level).join(
        basis_with_fallbacks, GROUP_KEY
    )
    resampled = reserving.with_credibility(
        _join_cohort_terms(cohorts, cohort_terms, num_partitions), replicate_key
    )
    priced = reserving.with_a_priori(
        with_cdf(resampled, settings, replicate_key, "book_ldfs"),
        settings,
        replicate_key,
    )
    priced = priced.withColumn(
        "experience_indication", F.coalesce("experience_indication", "book_indication")
    )
    portfolios = (
        basis_with_fallbacks.select(*PORTFOLIO_KEY, *PRICE_TERMS)
        .distinct()
        .repartition(num_partitions, *PORTFOLIO_KEY)
    )
    zero_reserves = portfolios.select(
        "*", _explode_replicate_ids(num_replicates), F.lit(0.0).alias("zero")
    )
    return (
        reserving.explode_methods(union_all([priced, zero_reserves]))
        .groupBy("replicate", *PORTFOLIO_KEY, "method", *PRICE_TERMS)
        .agg(
            strict_sum(
                F.coalesce("zero", reserving.unpaid_amount(F.col("method"), F.lit(1.0)))
            ).alias("reserve")
        )
        .repartition(num_partitions, *PORTFOLIO_KEY)
    )


def reserve_range(reserves: DataFrame) -> DataFrame:
    """Summarise the booked reserve, its bootstrap distribution and the cover's recoveries per portfolio and method.

    The layer is set from the booked reserve and fixed across replicates. Rows with a booked reserve use all
    ``replicates``; rows without one have null statistics.
    """
    keys = [*PORTFOLIO_KEY, "method"]
    is_original = F.col("replicate") == 0
    booked_reserve = F.max(F.when(is_original, F.col("reserve"))).over(
        Window.partitionBy(*keys)
    )
    replicate_reserve = F.when(
        ~is_original & F.col("booked_reserve").isNotNull(), F.col("reserve")
    )

    def probability(event: Column) -> Column:
        return F.avg(event.cast("int"))

    return (
        with_layer(reserves.withColumn("booked_reserve", booked_reserve))
        .groupBy(*keys, "booked_reserve", "attachment", "exhaustion")
        .agg(
            F.count(replicate_reserve).alias("replicates"),
            F.avg(replicate_reserve).alias("mean_reserve"),
            F.stddev_samp(replicate_reserve).alias("std_error"),
            *[
                F.percentile(replicate_reserve, F.lit(level)).alias(name)
                for name, level in QUANTILES.items()
            ],
            probability(replicate_reserve > F.col("attachment")).alias(
                "chance_cover_pays"
            ),
            probability(replicate_reserve >= F.col("exhaustion")).alias(
                "chance_cover_exhausted"
            ),
            F.avg(recovery(replicate_reserve)).alias("expected_recovery"),
        )
    )


def _join_cohort_terms(
    cohorts: DataFrame, terms: DataFrame, num_partitions: int
) -> DataFrame:
    """Inner-join ``terms`` on the cohort key, reusing the shuffle by portfolio that the reserving windows require."""
    term_structs = terms.select(
        *COHORT_KEY, F.struct(*terms.drop(*COHORT_KEY).columns).alias("terms")
    )
    return (
        union_all([cohorts, term_structs])
        .repartition(num_partitions, *PORTFOLIO_KEY)
        .withColumn(
            "matches", F.collect_list("terms").over(Window.partitionBy(*COHORT_KEY))
        )
        .filter(F.col("terms").isNull())
        .select(*cohorts.columns, F.inline("matches"))
    )


def _explode_replicate_ids(num_replicates: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_replicates))).alias("replicate")
