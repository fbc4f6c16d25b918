"""Reports for a single recorded run.

Amounts are additive only across groups and years. Methods and scenarios are alternative estimates of the same
liability, so every report either filters to one or reports them separately. Ratios are always ratios of sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import safe_divide
from lossdev.functions.money import sum_money
from lossdev.operators.cover import LAYER_COLUMNS
from lossdev.operators.headers import is_classified
from lossdev.operators.history import Run, recorded_reserve
from lossdev.operators.relational import aggregate_by_grain, union_all
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import (
    BASE,
    BORNHUETTER_FERGUSON,
    CHAIN_LADDER,
    COHORT_KEY,
    EXPECTED_CLAIMS,
    EXTENSION,
    GROUP_KEY,
    PORTFOLIO_KEY,
)

COHORT_GRAINS = {"cohort": COHORT_KEY, "group": GROUP_KEY, "portfolio": PORTFOLIO_KEY}
METHOD_SUFFIXES = {
    "cl": CHAIN_LADDER,
    "ec": EXPECTED_CLAIMS,
    "bf": BORNHUETTER_FERGUSON,
}


def filter_base_results(results_df: DataFrame, run: Run) -> DataFrame:
    """Return a run's results for the base scenario."""
    return results_df.filter(run.owns_row() & (F.col("scenario") == BASE))


def filter_booked_results(
    results_df: DataFrame, run: Run, method: str = BORNHUETTER_FERGUSON
) -> DataFrame:
    """Return a run's base scenario results for the booking method."""
    return filter_base_results(results_df, run).filter(F.col("method") == method)


def booked_position(
    results_df: DataFrame,
    run: Run,
    premium_rates_df: DataFrame,
    assumptions_df: DataFrame,
    method: str = BORNHUETTER_FERGUSON,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report booked ultimate, reserve, premium, expense and their ratios by cohort, group, year and portfolio.

    Results and premium are unioned rather than joined, so cohorts present in only one input are still included.
    """
    booked_df = filter_booked_results(results_df, run, method)
    earned = F.col("earned_premium_000") * settings.premium_unit
    premium_df = (
        premium_rates_df.join(
            booked_df.select(*PORTFOLIO_KEY), PORTFOLIO_KEY, "left_semi"
        )
        .join(assumptions_df, GROUP_KEY, "left")
        .select(
            *COHORT_KEY,
            earned.alias("earned_premium"),
            (earned * F.col("expense_ratio")).alias("expense"),
        )
    )
    losses_df = booked_df.select(
        *COHORT_KEY,
        F.when(F.col("ultimate").isNotNull(), F.col("paid_to_date")).alias("paid"),
        "ultimate",
        recorded_reserve().alias("reserve"),
    )
    amount_cols = ["paid", "ultimate", "reserve", "earned_premium", "expense"]
    grains = {**COHORT_GRAINS, "year": [*PORTFOLIO_KEY, "accident_year"]}
    totals_df = aggregate_by_grain(
        union_all([losses_df, premium_df]).filter(is_classified()),
        grains,
        *[F.sum(name).alias(name) for name in amount_cols],
    )
    loss_ratio = safe_divide("ultimate", "earned_premium")
    expense_ratio = safe_divide("expense", "earned_premium")
    return totals_df.withColumns(run.name_columns()).select(
        *_grain_columns(),
        "run_id",
        "run_label",
        *amount_cols,
        loss_ratio.alias("loss_ratio"),
        expense_ratio.alias("expense_ratio"),
        (loss_ratio + expense_ratio).alias("combined_ratio"),
    )


def method_comparison(results_df: DataFrame, run: Run) -> DataFrame:
    """Pivot the three methods into columns. Their spread is not additive, so it is computed after aggregation."""

    def sum_by_method(measure: str, amount: Column) -> dict[str, Column]:
        return {
            f"{measure}_{suffix}": F.sum(F.when(F.col("method") == method, amount))
            for suffix, method in METHOD_SUFFIXES.items()
        }

    ultimates = sum_by_method("ultimate", F.col("ultimate"))
    agg_exprs = {**ultimates, **sum_by_method("reserve", recorded_reserve())}
    classified_df = filter_base_results(results_df, run).filter(is_classified())
    totals_df = aggregate_by_grain(
        classified_df,
        COHORT_GRAINS,
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    spread = F.greatest(*ultimates) - F.least(*ultimates)
    return totals_df.select(
        *_grain_columns(), *agg_exprs, spread.alias("method_spread")
    )


def stress_impact(results_df: DataFrame, run: Run) -> DataFrame:
    """Compute the reserve uplift under stress by group and method, over cohorts with a reserve in both scenarios."""

    def get_scenario_reserve(scenario: str) -> Column:
        return F.max(F.when(F.col("scenario") == scenario, recorded_reserve()))

    return (
        results_df.filter(run.owns_row() & is_classified())
        .repartition(*GROUP_KEY)
        .groupBy(*COHORT_KEY, "method")
        .agg(
            get_scenario_reserve(BASE).alias("base"),
            get_scenario_reserve(EXTENSION).alias("stressed"),
        )
        .filter(F.col("base").isNotNull() & F.col("stressed").isNotNull())
        .groupBy(*GROUP_KEY, "method")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum("base").alias("base_reserve"),
            F.sum("stressed").alias("stressed_reserve"),
            F.sum(F.col("stressed") - F.col("base")).alias("uplift"),
        )
        .withColumn("uplift_ratio", safe_divide("uplift", "base_reserve"))
    )


def payout_pattern(
    triangle_df: DataFrame, results_df: DataFrame, run: Run
) -> DataFrame:
    """Compute the share of ultimate paid by each development age, using only cohorts that have reached that age."""
    ultimates_df = (
        filter_base_results(results_df, run)
        .filter(is_classified())
        .select(*COHORT_KEY, "method", "ultimate")
    )
    return (
        triangle_df.join(
            ultimates_df.select(*GROUP_KEY, "method").distinct(), GROUP_KEY
        )
        .join(ultimates_df, [*COHORT_KEY, "method"], "left")
        .groupBy(*GROUP_KEY, "method", "dev_age_months")
        .agg(
            F.count("*").alias("cohorts"),
            sum_money("cumulative_paid").alias("cumulative_paid"),
            F.sum("ultimate").alias("ultimate"),
        )
        .withColumn("paid_share", safe_divide("cumulative_paid", "ultimate"))
    )


def cover_summary(
    recorded_covers_df: DataFrame, run: Run, method: str = BORNHUETTER_FERGUSON
) -> DataFrame:
    """Return each portfolio's cover terms, recovery under the recorded stress and breakeven for one booking method."""
    return recorded_covers_df.filter(
        run.owns_row() & (F.col("method") == method)
    ).select(
        *PORTFOLIO_KEY,
        *LAYER_COLUMNS,
        "stressed_reserve",
        "recovery",
        "net_benefit",
        F.col("breakeven_shock").alias("breakeven_inflation"),
    )


def _grain_columns() -> list[str]:
    return [*PORTFOLIO_KEY, "grain", "rating_group", "accident_year"]
