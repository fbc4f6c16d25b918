"""Estimate cohort reserves using the Chain Ladder, Expected Claims and Bornhuetter-Ferguson methods.

The steps add columns to a DataFrame with one row per cohort. A portfolio has only a few cohorts regardless of its
claim count, so the DataFrame is partitioned and sorted by portfolio once for all downstream windows and aggregations.
Assumptions are also columns, so variants and scenarios are additional rows in the same query plan.

A missing input or a zero divisor makes the dependent values null, so bad data in one portfolio cannot fail the others.

``by`` lists extra grouping columns that distinguish versions of the same book, such as trend variants.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import (
    clip_lower,
    clip_upper,
    strict_sum,
    null_as_false,
    safe_divide,
)
from lossdev.operators.development import with_cdf
from lossdev.operators.premium import trend_factor
from lossdev.operators.relational import explode_rows
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import (
    BASE,
    CHAIN_LADDER,
    COHORT_KEY,
    EXPECTED_CLAIMS,
    EXTENSION,
    GLOBAL_PARAMETERS,
    GROUP_KEY,
    METHODS,
    PORTFOLIO_KEY,
)

# Cohort columns required by unpaid_amount().
PRICING_COLUMNS = [
    "paid_to_date",
    "cdf",
    "on_level_premium",
    "trend_factor",
    "credibility_z",
    "experience_indication",
    "plan_loss_ratio",
]


def global_parameters(global_assumptions_df: DataFrame) -> dict[str, float | None]:
    """Return the global assumptions by name, with None for unset values. Collects a single row to the driver."""
    agg_exprs = [
        F.max(F.when(F.col("parameter") == name, F.col("value"))).alias(name)
        for name in GLOBAL_PARAMETERS
    ]
    return global_assumptions_df.coalesce(1).agg(*agg_exprs).first().asDict()


def reserving_basis(
    assumptions_df: DataFrame, parameters: dict[str, float | None]
) -> DataFrame:
    """Return one row per reserved group, with its group-level and global assumptions as columns."""
    global_cols = {
        name: F.lit(parameters[name]).cast("double") for name in GLOBAL_PARAMETERS
    }
    return assumptions_df.withColumns(global_cols)


def with_claim_counts(cohorts_df: DataFrame, claim_counts_df: DataFrame) -> DataFrame:
    """Add ``claim_count``. Cohorts with claims but no payments are included because they count towards credibility."""
    return claim_counts_df.join(cohorts_df, COHORT_KEY, "left")


def with_premium(cohorts_df: DataFrame, on_level_df: DataFrame) -> DataFrame:
    """Add earned and on-level premium, leaving nulls for cohorts with no premium."""
    return cohorts_df.join(
        on_level_df.select(*COHORT_KEY, "earned_premium", "on_level_premium"),
        COHORT_KEY,
        "left",
    )


def with_experience(
    cohorts_df: DataFrame, basis_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter to reserved cohorts with payments, and add their assumptions, experience period and credibility.

    A portfolio's experience period is its oldest ``cred_mature_years`` accident years with payments, across all
    groups. A group's credibility grows with the square root of its claim count in those years.
    """
    return with_credibility(
        cohorts_df.join(basis_df, GROUP_KEY).repartition(*by, *PORTFOLIO_KEY), by
    )


def with_credibility(cohorts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Like :func:`with_experience`, for cohorts already joined to their assumptions and partitioned by portfolio."""
    portfolio_keys = [*by, *PORTFOLIO_KEY]
    has_payments = F.col("paid_to_date").isNotNull()
    paid_years = F.collect_set(F.when(has_payments, F.col("accident_year"))).over(
        Window.partitionBy(*portfolio_keys)
    )
    year_rank = F.array_position(F.sort_array(paid_years), F.col("accident_year"))
    mature_claim_count = F.sum(
        F.when(F.col("in_experience_period"), F.col("claim_count")).otherwise(0)
    )
    full_credibility_ratio = F.when(
        F.col("cred_full") > 0, safe_divide("mature_claim_count", "cred_full")
    )
    return (
        cohorts_df.sortWithinPartitions(*portfolio_keys, "rating_group")
        .withColumn(
            "in_experience_period",
            null_as_false(year_rank.between(1, F.col("cred_mature_years"))),
        )
        .withColumn(
            "mature_claim_count",
            mature_claim_count.over(Window.partitionBy(*by, *GROUP_KEY)),
        )
        .withColumn("credibility_z", clip_upper(F.sqrt(full_credibility_ratio), 1.0))
        .filter(has_payments)
    )


def build_reserving_context(
    cohorts_df: DataFrame,
    basis_df: DataFrame,
    on_level_df: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cohort-level reserving inputs that are independent of the loss trend and scenario."""
    return with_cdf(
        with_experience(with_premium(cohorts_df, on_level_df), basis_df, by),
        settings,
        by,
    )


def credibility_blend(
    credibility: Column, indication: Column, plan_loss_ratio: Column
) -> Column:
    """Return the a priori loss ratio: the credibility-weighted average of the experience and plan loss ratios."""
    return credibility * indication + (1 - credibility) * plan_loss_ratio


def with_a_priori(
    context_df: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Add the trend factor, the group's trended loss ratio over its experience period, and the blended ``elr``."""
    window = Window.partitionBy(*by, *GROUP_KEY)
    in_period = F.col("in_experience_period")
    trended_ultimate = F.col("paid_to_date") * F.col("cdf") * F.col("trend_factor")
    losses, premium = (
        strict_sum(amount, window, in_period)
        for amount in (trended_ultimate, "on_level_premium")
    )
    return (
        context_df.withColumn("trend_factor", trend_factor("loss_trend", settings))
        .withColumn("experience_indication", safe_divide(losses, premium))
        .withColumn(
            "elr",
            credibility_blend(
                F.col("credibility_z"),
                F.col("experience_indication"),
                F.col("plan_loss_ratio"),
            ),
        )
    )


def unpaid_amount(
    method: Column, tail_factor: Column, get_col: Callable[[str], Column] = F.col
) -> Column:
    """Return a cohort's unpaid amount under the given method, before inflation and floored at zero.

    The tail factor applies equally to every cohort's development, so it also scales the experience indication. The
    a priori loss ratio can therefore be recomputed without another pass over the group.

    Args:
        get_col: Resolves the ``PRICING_COLUMNS`` by name; defaults to the columns of the current row.
    """
    paid = get_col("paid_to_date").cast("double")
    cdf = get_col("cdf") * tail_factor
    elr = credibility_blend(
        get_col("credibility_z"),
        get_col("experience_indication") * tail_factor,
        get_col("plan_loss_ratio"),
    )
    expected_losses = safe_divide(
        get_col("on_level_premium") * elr, get_col("trend_factor")
    )
    outstanding = (
        F.when(method == CHAIN_LADDER, paid * cdf - paid)
        .when(method == EXPECTED_CLAIMS, expected_losses - paid)
        .otherwise(expected_losses * (1 - safe_divide(1.0, cdf)))
    )
    return clip_lower(outstanding, 0.0)


def apply_inflation(amount: Column, shock: Column, lag_years: Column) -> Column:
    """Compound an amount by an annual inflation shock over ``lag_years``."""
    return amount * F.pow(1 + shock, lag_years)


def explode_methods(df: DataFrame) -> DataFrame:
    return df.withColumn("method", F.explode(F.lit(list(METHODS))))


def standard_scenarios() -> Column:
    """Generate the base scenario and a stress scenario with tail development and an inflation shock."""
    stress_cols = {
        "tail": "ext_tail_factor",
        "shock": "ext_inflation_shock",
        "wait": "ext_tail_lag_years",
    }
    return explode_rows(
        {"scenario": BASE, "tail": 1.0, "shock": 0.0, "wait": 0.0},
        {
            "scenario": EXTENSION,
            **{name: F.col(assumption) for name, assumption in stress_cols.items()},
        },
    )


def project_reserves(
    priced_df: DataFrame, scenarios: Column | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the ``unpaid`` amount, payment ``lag`` in years, reserve and ultimate per cohort, scenario and method.

    Args:
        priced_df: The result of :func:`with_a_priori`.
        scenarios: A generator of ``tail``, ``shock``, ``wait`` and any labels; defaults to :func:`standard_scenarios`.
    """
    years_to_final_age = (
        settings.final_age_months - F.col("latest_dev_age_months")
    ) / 12
    return (
        explode_methods(
            priced_df.select(
                "*", standard_scenarios() if scenarios is None else scenarios
            )
        )
        .withColumns(
            {
                "unpaid": unpaid_amount(F.col("method"), F.col("tail")),
                "lag": years_to_final_age + F.col("wait"),
            }
        )
        .withColumn(
            "reserve", apply_inflation(F.col("unpaid"), F.col("shock"), F.col("lag"))
        )
        .withColumn("ultimate", F.col("paid_to_date") + F.col("reserve"))
    )


def reserve_results(projected_df: DataFrame) -> DataFrame:
    """Build the reserve results table. The loss ratio uses earned premium, not on-level premium."""
    loss_ratio = safe_divide("ultimate", "earned_premium")
    return projected_df.select(
        *COHORT_KEY,
        "method",
        "scenario",
        "paid_to_date",
        "ultimate",
        "reserve",
        loss_ratio.alias("loss_ratio"),
        "expense_ratio",
        (loss_ratio + F.col("expense_ratio")).alias("combined_ratio"),
    )


def projection_gaps(projected_df: DataFrame) -> DataFrame:
    """Report the unprojected cohort count, affected methods and missing inputs for each group with a null reserve."""
    needs_premium = F.col("method") != CHAIN_LADDER
    missing_input_checks = {
        "development_factor": F.col("cdf").isNull(),
        "on_level_premium": needs_premium & F.col("on_level_premium").isNull(),
        "loss_trend": needs_premium & ~null_as_false(F.col("trend_factor") != 0),
        "experience_indication": needs_premium
        & F.col("experience_indication").isNull(),
        "credibility": needs_premium & F.col("credibility_z").isNull(),
        "plan_loss_ratio": needs_premium & F.col("plan_loss_ratio").isNull(),
        "stress_assumption": ~null_as_false(F.col("tail") != 0)
        | F.col("shock").isNull()
        | F.col("wait").isNull(),
    }
    return (
        projected_df.filter(F.col("reserve").isNull())
        .groupBy(*GROUP_KEY)
        .agg(
            F.count_distinct("accident_year").alias("unprojected_cohorts"),
            _matching_condition_names(
                {method: F.col("method") == method for method in METHODS}
            ).alias("methods"),
            _matching_condition_names(missing_input_checks).alias("missing_inputs"),
        )
    )


def portfolio_totals(results_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum results by portfolio, method and scenario. Ultimate and reserve are null if any cohort is unprojected."""
    return results_df.groupBy(*by, *PORTFOLIO_KEY, "method", "scenario").agg(
        F.count("*").alias("cohorts"),
        F.count_if(F.col("ultimate").isNull()).alias("unprojected_cohorts"),
        F.sum("paid_to_date").alias("paid_to_date"),
        strict_sum("ultimate").alias("ultimate"),
        strict_sum("reserve").alias("reserve"),
    )


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an aggregate expression with the comma-separated names of the conditions met by any row in the group."""
    return F.concat_ws(
        ",",
        *[F.when(F.bool_or(condition), name) for name, condition in conditions.items()],
    )
