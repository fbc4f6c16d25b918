"""Reports on claims, handlers and payments.

Claims are pre-aggregated at a report's finest grain before the rollup to coarser grains expands the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import safe_divide
from lossdev.functions.dates import month_boundaries
from lossdev.functions.money import to_money_total, sum_money
from lossdev.operators.claims import incurred, with_durations
from lossdev.operators.headers import is_classified
from lossdev.operators.history import Run, recorded_reserve
from lossdev.operators.relational import aggregate_by_grain, union_all
from lossdev.operators.run_reports import COHORT_GRAINS, filter_booked_results
from lossdev.schemas import MONEY
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import (
    CLOSED,
    COHORT_KEY,
    GROUP_KEY,
    HANDLER_ROLE,
    OPEN,
    OVERSIGHT_ROLES,
    PORTFOLIO_KEY,
)

PAYMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_SKETCH_SIZE = 32_768
SKETCH_SIZE_BITS = 14


def _is_open() -> Column:
    return F.col("status") == OPEN


def _sum_counts(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def claim_kpis(
    claims: DataFrame, payments: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute claim counts, closure rate, average severity and average durations per cohort, group and portfolio."""
    duration_cols = ["time_to_settle_days", "open_claim_age_days"]
    claim_stats = (
        with_durations(claims, settings)
        .groupBy(*COHORT_KEY)
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(F.col("status") == CLOSED).alias("closed_claim_count"),
            *[F.sum(name).alias(f"{name}_sum") for name in duration_cols],
            *[F.count(name).alias(f"{name}_count") for name in duration_cols],
        )
    )
    cohort_paid = payments.groupBy(*COHORT_KEY).agg(F.sum("amount").alias("paid"))
    totals = aggregate_by_grain(
        union_all([claim_stats, cohort_paid]).filter(is_classified()),
        COHORT_GRAINS,
        _sum_counts("claim_count"),
        _sum_counts("closed_claim_count"),
        sum_money("paid").alias("paid"),
        *[
            safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in duration_cols
        ],
    )
    return totals.select(
        *PORTFOLIO_KEY,
        "grain",
        "rating_group",
        "accident_year",
        "claim_count",
        "closed_claim_count",
        safe_divide("closed_claim_count", "claim_count").alias("closure_rate"),
        "paid",
        safe_divide("paid", "claim_count").alias("average_severity"),
        *[f"avg_{name}" for name in duration_cols],
    )


def open_claim_aging(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count open claims per group, bucketed by the number of month boundaries since the report date."""
    months_open = month_boundaries(F.col("report_date"), F.lit(settings.valuation_date))
    age_buckets = {
        "open_0_3": months_open <= 3,
        "open_3_6": months_open.between(4, 6),
        "open_6_12": months_open.between(7, 12),
        "open_12_plus": months_open > 12,
    }
    return (
        claims.filter(is_classified())
        .groupBy(*GROUP_KEY)
        .agg(
            F.count_if(_is_open()).alias("open_claims"),
            *[
                F.count_if(_is_open() & in_bucket).alias(name)
                for name, in_bucket in age_buckets.items()
            ],
        )
    )


def handler_workload(claim_fact: DataFrame, staff: DataFrame) -> DataFrame:
    """Compute claim counts and total paid per handler, ranked by descending claim count within each portfolio."""
    workloads = (
        claim_fact.filter(is_classified())
        .groupBy("handler_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(_is_open()).alias("open_claims"),
            sum_money("cumulative_paid").alias("paid"),
        )
    )
    handlers = staff.select(
        "handler_id",
        *PORTFOLIO_KEY,
        "name",
        F.col("assigned_rating_group").alias("rating_group"),
    )
    rank_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy(F.desc("claim_count"))
    return handlers.join(workloads, "handler_id").withColumn(
        "busiest_rank", F.rank().over(rank_window)
    )


def filter_visible_claims(
    claim_fact: DataFrame, staff: DataFrame, email: str
) -> DataFrame:
    """Apply row-level security: handlers see their own claims, oversight roles their portfolio, and others nothing."""
    viewer = staff.filter(F.col("email") == email)
    portfolio_scope = viewer.filter(F.col("role").isin(*OVERSIGHT_ROLES)).select(
        *PORTFOLIO_KEY
    )
    handler_scope = viewer.filter(F.col("role") == HANDLER_ROLE).select("handler_id")
    own_claims = claim_fact.join(handler_scope, "handler_id", "left_semi").join(
        portfolio_scope, PORTFOLIO_KEY, "left_anti"
    )
    return (
        claim_fact.join(portfolio_scope, PORTFOLIO_KEY, "left_semi")
        .unionByName(own_claims)
        .select(*claim_fact.columns)
    )


def summarise_access_scopes(claims: DataFrame, staff: DataFrame) -> DataFrame:
    """Summarise the data each staff member can access under the rules of :func:`filter_visible_claims`.

    Claims are pre-aggregated per handler and per portfolio, and each staff member is joined to the aggregate for
    their role. This avoids joining staff to individual claims.

    Args:
        claims: One row per claim, with its handler and its totals.
    """
    handler_totals = claims.groupBy(*GROUP_KEY, "handler_id").agg(
        F.count("*").alias("claims"),
        F.sum("transaction_count").alias("transactions"),
        F.sum("cumulative_paid").alias("paid"),
    )
    scopes = aggregate_by_grain(
        handler_totals,
        {"handler": [*PORTFOLIO_KEY, "handler_id"], "portfolio": PORTFOLIO_KEY},
        F.sum("claims").alias("visible_claims"),
        F.count_distinct("rating_group").alias("visible_groups"),
        F.sum("transactions").alias("visible_transactions"),
        F.sum("paid").alias("visible_paid"),
    )
    role, owner = F.col("role"), F.col("handler_id")
    scopes = scopes.withColumn(
        "owner", F.when(F.col("grain") == "portfolio", "").otherwise(owner)
    ).drop("handler_id")
    return (
        staff.withColumns(
            {
                "grain": F.when(role == HANDLER_ROLE, "handler").when(
                    role.isin(*OVERSIGHT_ROLES), "portfolio"
                ),
                "owner": F.when(role == HANDLER_ROLE, owner).otherwise(""),
            }
        )
        .join(scopes, [*PORTFOLIO_KEY, "grain", "owner"], "left")
        .fillna(0, ["visible_claims", "visible_groups", "visible_transactions"])
        .select(
            "handler_id",
            *PORTFOLIO_KEY,
            "role",
            "visible_claims",
            "visible_groups",
            "visible_transactions",
            to_money_total("visible_paid").alias("visible_paid"),
        )
    )


def largest_claims(claims: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each portfolio's top claims by incurred (paid plus case reserve), with their share of cohort payments.

    Filtering on the rank lets each task keep only its local top N before the shuffle.

    Args:
        claims: One row per claim with its totals; it is read twice.
    """
    rank_window = Window.partitionBy(*PORTFOLIO_KEY).orderBy(
        F.desc("incurred"), "claim_id"
    )
    cohort_paid = claims.groupBy(*COHORT_KEY).agg(
        F.sum("cumulative_paid").alias("cohort_paid")
    )
    return (
        claims.withColumn("incurred", incurred())
        .withColumn("size_rank", F.row_number().over(rank_window))
        .filter(F.col("size_rank") <= top_n)
        .join(cohort_paid, COHORT_KEY)
        .select(
            *PORTFOLIO_KEY,
            "size_rank",
            "claim_id",
            "rating_group",
            "accident_year",
            "cumulative_paid",
            "latest_case_reserve",
            "incurred",
            safe_divide("cumulative_paid", "cohort_paid").alias("cohort_paid_share"),
        )
    )


def payment_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate payment quantiles per rating group and accident year across all portfolios (rank error about 0.01%).

    The KLL sketch stores integer pennies, so every quantile is an actual payment amount with no loss of precision.
    """
    sketches = payments.groupBy("rating_group", "accident_year").agg(
        F.count("*").alias("payment_count"),
        F.kll_sketch_agg_bigint(
            (F.col("amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
        ).alias("pennies"),
        F.max("amount").alias("max_amount"),
    )
    quantiles = [
        (
            F.kll_sketch_get_quantile_bigint("pennies", F.lit(level)).cast(
                "decimal(18)"
            )
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, level in PAYMENT_QUANTILES.items()
    ]
    return sketches.select(
        "rating_group", "accident_year", "payment_count", *quantiles, "max_amount"
    )


def active_claims(ledger: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the distinct claims with ledger activity per month, per year and overall, typically within 1%.

    Only monthly HyperLogLog sketches are shuffled; they are merged to produce the coarser grains.
    """
    txn_date = F.col("transaction_date")
    sketches = (
        ledger.filter(txn_date <= settings.valuation_date)
        .groupBy(
            F.year(txn_date).alias("calendar_year"), F.month(txn_date).alias("month_no")
        )
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("claim_id"), SKETCH_SIZE_BITS).alias("claims"),
        )
    )
    grains = {
        "month": ["calendar_year", "month_no"],
        "year": ["calendar_year"],
        "all": [],
    }
    estimate = F.hll_sketch_estimate(F.hll_union_agg("claims"))
    totals = aggregate_by_grain(
        sketches,
        grains,
        F.sum("rows").alias("row_count"),
        estimate.alias("active_claims"),
    )
    return totals.select(
        "grain", "calendar_year", "month_no", "row_count", "active_claims"
    )


def portfolio_headlines(
    claim_fact: DataFrame,
    premium_rates: DataFrame,
    results: DataFrame,
    run: Run,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise claims, premium and booked reserve per portfolio. ``claim_fact`` must include the duration columns."""
    in_scope = is_classified()
    claims = claim_fact.groupBy(*PORTFOLIO_KEY).agg(
        F.count_if(in_scope).alias("claim_count"),
        F.count_if(in_scope & _is_open()).alias("open_claims"),
        sum_money("cumulative_paid", in_scope).alias("paid"),
        F.avg(F.when(in_scope, F.col("time_to_settle_days"))).alias(
            "avg_time_to_settle_days"
        ),
    )
    earned = F.sum(F.col("earned_premium_000") * settings.premium_unit).alias(
        "earned_premium"
    )
    booked = F.sum(recorded_reserve()).alias("booked_reserve")
    return (
        claims.join(
            premium_rates.filter(in_scope).groupBy(*PORTFOLIO_KEY).agg(earned),
            PORTFOLIO_KEY,
            "left",
        )
        .withColumns(run.name_columns())
        .join(
            filter_booked_results(results, run)
            .filter(in_scope)
            .groupBy(*PORTFOLIO_KEY)
            .agg(booked),
            PORTFOLIO_KEY,
            "left",
        )
    )
