"""Run history: parameter logging, promoted run lookup and run comparison.

The registry has one row per run and does not grow with data volume, so the promoted run is collected to the driver
and its id is pushed down as a filter to the scans of the large tables.
"""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import strict_sum, null_as_false, safe_divide
from lossdev.operators import checks
from lossdev.operators.relational import union_all
from lossdev.operators.reserving import explode_methods, portfolio_totals, unpaid_amount
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import (
    BASE,
    COHORT_KEY,
    ESTIMATED,
    ESTIMATED_TREND_PARAMETER,
    GLOBAL_PARAMETERS,
    GROUP_KEY,
    GROUP_PARAMETERS,
    METHODS,
    PORTFOLIO_KEY,
    SCENARIOS,
    TREND_SOURCES,
)

ESTIMATE_KEY = [*PORTFOLIO_KEY, "method", "scenario"]
RESULT_KEY = ["run_id", *COHORT_KEY, "method", "scenario"]
PARAMETER_KEY = ["run_id", *PORTFOLIO_KEY, "parameter_name", "rating_group"]


class Run(NamedTuple):
    """A registry entry. An instance with all fields None means "no run", and its filter matches no rows."""

    run_id: str | None = None
    label: str | None = None
    trend_source: str | None = None

    def owns_row(self) -> Column:
        return F.col("run_id") == F.lit(self.run_id).cast("string")

    def name_columns(self) -> dict[str, Column]:
        return {
            "run_id": F.lit(self.run_id).cast("string"),
            "run_label": F.lit(self.label).cast("string"),
        }


def invocation_id(now: datetime) -> str:
    """Return the id shared by all runs of one invocation. ``now`` must be timezone-aware."""
    return f"inv_{_format_utc_timestamp(now)}"


def run_id(now: datetime, trend_source: str) -> str:
    return f"run_{_format_utc_timestamp(now)}_{trend_source.lower()}"


def _format_utc_timestamp(now: datetime) -> str:
    if now.tzinfo is None:
        raise ValueError("the clock needs a time zone")
    return now.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")


def filter_promoted_run(registry: DataFrame) -> DataFrame:
    """Return the promoted run used for reporting, as at most one row. Ties are broken by the highest ``run_id``."""
    return registry.filter("is_promoted").orderBy(F.desc("run_id")).limit(1)


def get_promoted_run(registry: DataFrame) -> Run:
    rows = filter_promoted_run(registry).select(*Run._fields).collect()
    return Run(*rows[0]) if rows else Run()


def promoted_run_status(registry: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return the promoted run's entry with its portfolio count per table and the count found in only some tables."""
    run = get_promoted_run(registry)
    presence_flags = union_all(
        df.filter(run.owns_row()).select(
            "run_id", *PORTFOLIO_KEY, F.lit(True).alias(name)
        )
        for name, df in tables.items()
    )
    counts = {name: F.count_if(name) for name in tables}
    counts["incomplete_portfolios"] = F.count_if(~F.least(F.lit(True), *tables))
    portfolio_counts = (
        presence_flags.groupBy("run_id", *PORTFOLIO_KEY)
        .agg(*[(F.count(name) > 0).alias(name) for name in tables])
        .groupBy("run_id")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    promoted_count = registry.filter("is_promoted").select(F.count("*")).scalar()
    entry = (
        filter_promoted_run(registry)
        .drop("is_promoted")
        .withColumn("promoted_runs", promoted_count)
    )
    return entry.join(portfolio_counts, "run_id", "left").fillna(0, list(counts))


def recorded_reserve() -> Column:
    return F.col("ultimate") - F.col("paid_to_date")


def run_parameters(
    assumptions_by_group: DataFrame,
    assumptions_global: DataFrame,
    trends: DataFrame,
    trend_value: float | None = None,
) -> DataFrame:
    """Return all of a run's assumptions in long format. Global ones are logged per portfolio, with a null group.

    Args:
        assumptions_global: A small, fixed-size table of settings, which is collected to the driver.
        trends: The estimated trend per group, which is logged whether or not the run used it.
        trend_value: A manual loss trend override. It is logged instead of the table value because the run used it.
    """
    settings = dict(assumptions_global.select("parameter", "value").collect())
    if trend_value is not None:
        settings["loss_trend"] = trend_value
    pairs = [
        F.struct(F.lit(name), F.lit(value).cast("double"))
        for name, value in settings.items()
    ]
    global_params = F.inline(
        F.array(*pairs).cast("array<struct<parameter_name:string,value:double>>")
    )
    trend_params = trends.select(
        *GROUP_KEY,
        F.lit(ESTIMATED_TREND_PARAMETER).alias("parameter_name"),
        F.col("estimated_trend").alias("value"),
    )
    param_dfs = [
        assumptions_by_group.unpivot(
            GROUP_KEY, list(GROUP_PARAMETERS), "parameter_name", "value"
        ),
        assumptions_by_group.select(*PORTFOLIO_KEY)
        .distinct()
        .select(*PORTFOLIO_KEY, global_params),
        trend_params,
    ]
    return union_all(param_dfs).select(
        *PORTFOLIO_KEY, "parameter_name", "rating_group", "value"
    )


def logged_global_parameters(parameters: DataFrame) -> DataFrame:
    """Pivot the logged global assumptions into columns, with one row per run and portfolio."""
    global_params = parameters.filter(F.col("rating_group").isNull())
    return global_params.groupBy("run_id", *PORTFOLIO_KEY).agg(
        *map(_logged_parameter, GLOBAL_PARAMETERS)
    )


def logged_basis(groups: DataFrame, parameters: DataFrame, run: Run) -> DataFrame:
    """Reconstruct a run's reserving basis for the given groups. Parameters that were not logged are null."""
    run_params = parameters.filter(run.owns_row())
    by_group = run_params.groupBy(*GROUP_KEY).agg(
        *map(_logged_parameter, [*GROUP_PARAMETERS, ESTIMATED_TREND_PARAMETER])
    )
    basis = (
        groups.select(*GROUP_KEY)
        .join(
            logged_global_parameters(run_params).drop("run_id"), PORTFOLIO_KEY, "left"
        )
        .join(by_group, GROUP_KEY, "left")
    )
    if run.trend_source == ESTIMATED:
        basis = basis.withColumn("loss_trend", F.col(ESTIMATED_TREND_PARAMETER))
    return basis.drop(ESTIMATED_TREND_PARAMETER)


def _logged_parameter(name: str) -> Column:
    return F.max(F.when(F.col("parameter_name") == name, F.col("value"))).alias(name)


def union_bases(current: DataFrame, replayed: DataFrame) -> DataFrame:
    """Union the current and replayed bases, tagged with ``is_replay``, so that one query plan projects both."""
    return union_all(
        [
            current.withColumn("is_replay", F.lit(False)),
            replayed.withColumn("is_replay", F.lit(True)),
        ]
    )


def replay_effects(
    priced_cohorts: DataFrame, results: DataFrame, run: Run
) -> DataFrame:
    """Decompose the change from a run's base reserve to the current reserve into data and assumption effects.

    Args:
        priced_cohorts: The current cohorts, priced on the output of :func:`union_bases`.
    """
    keys = [*PORTFOLIO_KEY, "method"]
    reserve = unpaid_amount(F.col("method"), F.lit(1.0))
    is_replay = F.col("is_replay")
    recomputed = (
        explode_methods(priced_cohorts)
        .groupBy(*keys)
        .agg(
            strict_sum(reserve, where=is_replay).alias("replayed_reserve"),
            strict_sum(reserve, where=~is_replay).alias("current_reserve"),
        )
    )
    return (
        results.filter(run.owns_row() & (F.col("scenario") == BASE))
        .groupBy(*keys)
        .agg(strict_sum(recorded_reserve()).alias("recorded_reserve"))
        .join(recomputed, keys, "left")
        .withColumn("data_effect", safe_divide("replayed_reserve", "recorded_reserve"))
        .withColumn(
            "assumption_effect", safe_divide("current_reserve", "replayed_reserve")
        )
    )


def run_totals(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each registered run's totals by portfolio, method and scenario, and add the run metadata."""
    totals = portfolio_totals(
        results.withColumn("reserve", recorded_reserve()), by=["run_id"]
    )
    return totals.join(
        registry.select("run_id", "trend_source", "label", "is_promoted"), "run_id"
    )


def compare_runs(results: DataFrame, baseline: Run) -> DataFrame:
    """Compare the reserves of all other runs with the baseline, over the cohorts that have a reserve in both."""
    join_key = [*COHORT_KEY, "method", "scenario"]
    baseline_reserves = results.filter(baseline.owns_row()).select(
        *join_key, recorded_reserve().alias("theirs"), F.lit(True).alias("in_baseline")
    )
    baseline_counts = baseline_reserves.groupBy(*ESTIMATE_KEY).agg(
        F.count("*").alias("baseline_cohorts")
    )
    change = recorded_reserve() - F.col("theirs")
    is_shared = change.isNotNull()
    total_cohorts = F.coalesce("baseline_cohorts", F.lit(0)) + F.col("own_cohorts")
    return (
        results.filter(~baseline.owns_row())
        .join(baseline_reserves, join_key, "left")
        .groupBy("run_id", *ESTIMATE_KEY)
        .agg(
            F.count_if(is_shared).alias("shared_cohorts"),
            F.count_if(F.col("in_baseline").isNull()).alias("own_cohorts"),
            F.sum(F.when(is_shared, recorded_reserve())).alias("reserve"),
            F.sum(F.when(is_shared, F.col("theirs"))).alias("promoted_reserve"),
            F.sum(change).alias("reserve_change"),
            F.max(F.abs(change)).alias("largest_change"),
        )
        .join(baseline_counts, ESTIMATE_KEY, "left")
        .select(
            "run_id",
            *ESTIMATE_KEY,
            "shared_cohorts",
            (total_cohorts - F.col("shared_cohorts")).alias("unshared_cohorts"),
            "reserve",
            "promoted_reserve",
            "reserve_change",
            "largest_change",
        )
    )


def compare_parameters(parameters: DataFrame, baseline: Run) -> DataFrame:
    """Return the assumptions each run added, removed or changed relative to the baseline, for shared portfolios."""
    baseline_params = parameters.filter(baseline.owns_row()).drop("run_id")
    candidate_params = parameters.filter(~baseline.owns_row()).join(
        baseline_params.select(*PORTFOLIO_KEY), PORTFOLIO_KEY, "left_semi"
    )
    baseline_per_run = (
        candidate_params.select("run_id", *PORTFOLIO_KEY)
        .distinct()
        .join(baseline_params, PORTFOLIO_KEY)
    )
    is_candidate = F.col("is_ours")
    change_type = (
        F.when(~F.col("in_theirs"), "added")
        .when(~F.col("in_ours"), "removed")
        .when(~F.col("value").eqNullSafe(F.col("promoted_value")), "changed")
    )
    return (
        union_all(
            [
                candidate_params.withColumn("is_ours", F.lit(True)),
                baseline_per_run.withColumn("is_ours", F.lit(False)),
            ]
        )
        .groupBy(*PARAMETER_KEY)
        .agg(
            F.bool_or(is_candidate).alias("in_ours"),
            F.bool_or(~is_candidate).alias("in_theirs"),
            F.max(F.when(is_candidate, F.col("value"))).alias("value"),
            F.max(F.when(~is_candidate, F.col("value"))).alias("promoted_value"),
        )
        .select(
            *PARAMETER_KEY, change_type.alias("change_type"), "value", "promoted_value"
        )
        .filter(F.col("change_type").isNotNull())
    )


def count_rows_per_run(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("run_id").agg(F.count("*").alias(name))


def audit_runs(
    registry: DataFrame,
    parameters: DataFrame,
    results: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per run found in any of the three tables, with its violation counts and a ``passed`` flag."""
    is_unknown = (
        checks.is_not_in_set("rating_group", settings.rating_groups)
        | checks.is_not_in_set("method", METHODS)
        | checks.is_not_in_set("scenario", SCENARIOS)
    )
    promoted_count = (
        registry.filter("is_promoted").select(F.count_distinct("run_id")).scalar()
    )
    count_dfs = [
        registry.groupBy("run_id").agg(
            F.count("*").alias("registrations"),
            F.count_if(
                ~null_as_false(F.col("trend_source").isin(*TREND_SOURCES))
            ).alias("unknown_sources"),
            F.count_if("is_promoted").alias("promoted_rows"),
        ),
        results.groupBy("run_id").agg(
            F.count("*").alias("result_rows"),
            F.count_if(checks.is_missing("ultimate")).alias("null_ultimates"),
            F.count_if(is_unknown).alias("unknown_values"),
        ),
        count_rows_per_run(parameters, "parameter_rows"),
        count_rows_per_run(
            checks.find_duplicate_keys(results, RESULT_KEY), "repeated_result_keys"
        ),
    ]
    counts = union_all(count_dfs)
    count_columns = [name for name in counts.columns if name != "run_id"]
    max_violations = F.greatest(
        "unknown_sources", "null_ultimates", "unknown_values", "repeated_result_keys"
    )
    is_complete = (
        (F.col("registrations") == 1)
        & (F.col("result_rows") > 0)
        & (F.col("parameter_rows") > 0)
    )
    return (
        counts.groupBy("run_id")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
        .withColumn("is_registered", F.col("registrations") > 0)
        .withColumn(
            "promotion_conflict", (F.col("promoted_rows") > 0) & (promoted_count > 1)
        )
        .withColumn(
            "passed", is_complete & (max_violations == 0) & ~F.col("promotion_conflict")
        )
    )
