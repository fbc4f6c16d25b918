"""Reserve stress tests, and backtests against actual ultimate claim costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import strict_sum, safe_divide
from lossdev.functions.money import to_money_total, sum_money
from lossdev.operators.relational import explode_rows
from lossdev.operators.reserving import apply_inflation, project_reserves, unpaid_amount
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import BASE, COHORT_KEY, GROUP_KEY, PORTFOLIO_KEY

TAIL_PCTS = (0, 1, 2, 5, 10, 20)
SHOCK_PCTS = tuple(range(11))


def stress_grid(
    priced_cohorts: DataFrame,
    tail_pcts: Sequence[int] = TAIL_PCTS,
    shock_pcts: Sequence[int] = SHOCK_PCTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute stressed and base reserves by portfolio and method for every tail factor and inflation shock pair.

    Cohorts are projected once per tail factor and aggregated by lag before the rows are exploded by shock.
    """
    tail_lag = F.col("ext_tail_lag_years")
    tail_scenarios = explode_rows(
        *[
            {"tail_pct": pct, "tail": 1 + pct / 100, "shock": 0.0, "wait": tail_lag}
            for pct in tail_pcts
        ]
    )
    keys = [*PORTFOLIO_KEY, "method", "tail_pct"]
    return (
        project_reserves(priced_cohorts, tail_scenarios, settings)
        .groupBy(*keys, "lag")
        .agg(
            strict_sum("unpaid").alias("unpaid"),
            strict_sum(unpaid_amount(F.col("method"), F.lit(1.0))).alias("base"),
        )
        .withColumn("shock_pct", F.explode(F.lit(list(shock_pcts))))
        .groupBy(*keys, "shock_pct")
        .agg(
            strict_sum(
                apply_inflation(F.col("unpaid"), F.col("shock_pct") / 100, F.col("lag"))
            ).alias("reserve"),
            strict_sum("base").alias("base_reserve"),
        )
        .withColumn("reserve_ratio", safe_divide("reserve", "base_reserve"))
    )


def reserve_backtest(results: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compare base ultimates by group and method with the actual cost of all claims, including unreported ones."""
    actuals = outcomes.groupBy(*COHORT_KEY).agg(F.sum("true_ultimate").alias("truth"))
    return (
        results.filter((F.col("scenario") == BASE) & F.col("ultimate").isNotNull())
        .join(actuals, COHORT_KEY, "left")
        .groupBy(*GROUP_KEY, "method")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum("ultimate").alias("ultimate"),
            sum_money("truth").alias("true_cost"),
            F.sum(F.abs(F.col("ultimate") - to_money_total("truth"))).alias(
                "absolute_error"
            ),
        )
        .withColumn("bias_ratio", safe_divide("ultimate", "true_cost"))
        .withColumn("error_ratio", safe_divide("absolute_error", "true_cost"))
    )
