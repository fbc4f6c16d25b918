"""Data quality checks and reports for the cover valuations stored by earlier runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false
from lossdev.operators import checks
from lossdev.operators.history import Run
from lossdev.operators.relational import union_all
from lossdev.vocabulary import (
    ASSUMED_STRESS,
    BREAKEVEN,
    COVER_SCENARIOS,
    METHODS,
    PORTFOLIO_KEY,
)

COVER_KEY = ["run_id", *PORTFOLIO_KEY, "booked_method"]
STRESS_FIGURES = [
    "booked_reserve",
    "attachment",
    "exhaustion",
    "adc_limit",
    "premium",
    "stressed_reserve",
    "recovery",
    "net_benefit",
]
FAILURE_COUNT_COLUMNS = [
    "null_rows",
    "unknown_rows",
    "dangling_rows",
    "repeated_keys",
    "missing_covers",
]


def _sum_or_zero(name: str) -> Column:
    return F.zeroifnull(F.sum(name)).alias(name)


def audit_covers(
    registry: DataFrame, covers: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per run found in any of the three tables, with cover check failure counts and a ``passed`` flag.

    A cover is dangling if its run has no reserves for that portfolio and method, and missing if those reserves are
    complete but it lacks a scenario. Matching uses a union and aggregation, so duplicate keys cause no join fan-out.
    """
    has_null = F.greatest(*map(checks.is_missing, ["run_id", "scenario", "adc_limit"]))
    is_unknown = checks.is_not_in_set("booked_method", METHODS) | checks.is_not_in_set(
        "scenario", COVER_SCENARIOS
    )
    valuations = covers.groupBy(*COVER_KEY, "scenario").agg(
        F.count("*").alias("cover_rows"),
        F.count_if(has_null).alias("null_rows"),
        F.count_if(is_unknown).alias("unknown_rows"),
    )
    reserves = results.select(
        "run_id", *PORTFOLIO_KEY, F.col("method").alias("booked_method"), "ultimate"
    )
    reserves = reserves.withColumn("is_projected", F.col("ultimate").isNotNull())
    is_matched = F.least(*map(F.isnotnull, [*COVER_KEY, "is_projected"]))
    lacks_scenario = (
        F.least(
            *[F.count_if(F.col("scenario") == scenario) for scenario in COVER_SCENARIOS]
        )
        == 0
    )
    cover_counts = (
        union_all([valuations, reserves])
        .groupBy(*COVER_KEY)
        .agg(
            *map(_sum_or_zero, ["cover_rows", "null_rows", "unknown_rows"]),
            F.count_if(F.col("cover_rows") > 1).alias("repeated_keys"),
            F.bool_and("is_projected").alias("is_projected"),
            null_as_false(F.bool_and("is_projected") & lacks_scenario)
            .cast("long")
            .alias("missing_covers"),
        )
        .withColumn("dangling_rows", F.when(~is_matched, F.col("cover_rows")))
    )
    return (
        union_all(
            [
                cover_counts,
                registry.select("run_id", F.lit(True).alias("is_registered")),
            ]
        )
        .groupBy("run_id")
        .agg(
            (F.count("is_registered") > 0).alias("is_registered"),
            *map(_sum_or_zero, ["cover_rows", *FAILURE_COUNT_COLUMNS]),
        )
        .withColumn(
            "passed",
            F.col("is_registered")
            & (F.col("cover_rows") > 0)
            & (F.greatest(*FAILURE_COUNT_COLUMNS) == 0),
        )
    )


def cover_report(covers: DataFrame, run: Run) -> DataFrame:
    """Report a run's stored covers by portfolio and method, with the stressed reserve's position relative to the layer.

    Stored values are not recomputed. A scenario with no rows or conflicting rows yields nulls, not an arbitrary row.
    """

    def get_unique_row(scenario: str) -> Column:
        row = F.when(
            F.col("scenario") == scenario, F.struct("inflation_shock", *STRESS_FIGURES)
        )
        return F.when(F.min(row) == F.max(row), F.min(row))

    stressed_reserve = F.col("stressed_reserve")
    attachment = F.col("attachment")
    exhaustion = F.col("exhaustion")
    position = (
        F.when(stressed_reserve >= exhaustion, "exhausted")
        .when(stressed_reserve > attachment, "inside")
        .otherwise("below")
    )
    return (
        covers.filter(
            run.owns_row()
            & F.col("booked_method").isin(*METHODS)
            & F.col("scenario").isin(*COVER_SCENARIOS)
        )
        .groupBy(*PORTFOLIO_KEY, "booked_method")
        .agg(
            get_unique_row(ASSUMED_STRESS).alias("stress"),
            get_unique_row(BREAKEVEN).alias("breakeven"),
        )
        .select(
            *PORTFOLIO_KEY,
            "booked_method",
            *[f"stress.{name}" for name in STRESS_FIGURES],
            F.col("stress.inflation_shock").alias("assumed_shock"),
            F.col("breakeven.inflation_shock").alias("breakeven_inflation"),
        )
        .withColumn(
            "shock_headroom", F.col("breakeven_inflation") - F.col("assumed_shock")
        )
        .withColumn(
            "stress_position",
            F.when((stressed_reserve + attachment + exhaustion).isNotNull(), position),
        )
    )
