"""Adverse development cover (ADC): a reinsurance layer on a portfolio's total reserve.

Unpaid amounts are independent of the inflation shock, whose effect depends only on the payment lag. A cover's
*exposure* is therefore a small array of (lag, unpaid), one element per development age, and the reserve at any shock
is a sum over that array. Breakevens are solved row by row, without re-reading the cohorts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import clip_lower, clip_upper
from lossdev.functions.bisection import bisect, array_sum
from lossdev.operators.relational import explode_rows
from lossdev.operators.reserving import PRICING_COLUMNS, apply_inflation, unpaid_amount
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import ASSUMED_STRESS, BASE, BREAKEVEN, EXTENSION, PORTFOLIO_KEY

# Breakeven search intervals. 21 bisection iterations narrow either interval to less than 1e-6.
SHOCK_RANGE = (0.0, 2.0)
TAIL_RANGE = (1.0, 3.0)
BISECTION_ITERATIONS = 21

ALREADY_EXHAUSTED = "already_exhausted"
UNREACHABLE = "unreachable"
SOLVED = "solved"

COVER_GRAIN = [*PORTFOLIO_KEY, "booked_method"]
PRICE_TERMS = ["adc_attachment_pct", "adc_exhaustion_pct", "adc_rate_on_line"]
LAYER_COLUMNS = ["booked_reserve", "attachment", "exhaustion", "adc_limit", "premium"]


def with_layer(covers: DataFrame) -> DataFrame:
    """Add the attachment and exhaustion points (both multiples of ``booked_reserve``), the limit and the premium."""
    booked_reserve = F.col("booked_reserve")
    return (
        covers.withColumn("attachment", booked_reserve * F.col("adc_attachment_pct"))
        .withColumn("exhaustion", booked_reserve * F.col("adc_exhaustion_pct"))
        .withColumn("adc_limit", F.col("exhaustion") - F.col("attachment"))
        .withColumn("premium", F.col("adc_limit") * F.col("adc_rate_on_line"))
    )


def recovery(reserve: Column) -> Column:
    """Return the layer's recovery: the excess of ``reserve`` over the attachment point, capped at the limit."""
    return clip_upper(clip_lower(reserve - F.col("attachment"), 0.0), "adc_limit")


def with_recovery(covers: DataFrame) -> DataFrame:
    """Add the recovery at ``stressed_reserve`` and the net benefit after premium."""
    valued_covers = covers.withColumn("recovery", recovery(F.col("stressed_reserve")))
    return valued_covers.withColumn("net_benefit", F.col("recovery") - F.col("premium"))


def reserve_at_shock(shock: Column) -> Column:
    """Return the stressed reserve for the row's exposure under the given inflation shock."""
    return array_sum(
        F.col("exposure"),
        lambda entry: apply_inflation(entry["unpaid"], shock, entry["lag"]),
    )


def with_breakeven(
    covers: DataFrame,
    name: str,
    reserve_fn: Callable[[Column], Column],
    bounds: tuple[float, float],
) -> DataFrame:
    """Add column ``name``, the minimum stress that exhausts the cover, and the ``outcome`` of the bisection search."""
    low, high = bounds

    def is_exhausted(stress: Column) -> Column:
        return reserve_fn(stress) >= F.col("exhaustion")

    outcome = (
        F.when(is_exhausted(F.lit(low)), ALREADY_EXHAUSTED)
        .when(~is_exhausted(F.lit(high)), UNREACHABLE)
        .when(F.col("exhaustion").isNotNull(), SOLVED)
    )
    breakeven = F.when(F.col("outcome") == ALREADY_EXHAUSTED, low)
    breakeven = breakeven.when(
        F.col("outcome") == SOLVED,
        bisect(is_exhausted, low, high, BISECTION_ITERATIONS),
    )
    return covers.withColumn("outcome", outcome).withColumn(name, breakeven)


def covers(projected: DataFrame) -> DataFrame:
    """Build one cover per portfolio and booking method, with its layer, exposure, breakeven and ``null_reserves``.

    Args:
        projected: Cohorts projected under the base and extension scenarios.
    """
    keys = [*PORTFOLIO_KEY, "method", *PRICE_TERMS, "ext_inflation_shock"]
    is_base = F.col("scenario") == BASE
    is_stress = F.col("scenario") == EXTENSION
    return (
        projected.groupBy(*keys, "latest_dev_age_months")
        .agg(
            F.sum(F.when(is_base, F.col("reserve"))).alias("booked"),
            F.sum(F.when(is_stress, F.col("unpaid"))).alias("unpaid"),
            F.max(F.when(is_stress, F.col("lag"))).alias("lag"),
            F.count_if(F.col("reserve").isNull()).alias("null_reserves"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("booked").alias("booked_reserve"),
            _collect_exposure(),
            F.sum("null_reserves").alias("null_reserves"),
        )
        .withColumnRenamed("method", "booked_method")
        .transform(with_layer)
        .transform(with_breakeven, "breakeven_shock", reserve_at_shock, SHOCK_RANGE)
    )


def cover_valuation(all_covers: DataFrame) -> DataFrame:
    """Value each cover at the assumed and breakeven shocks, excluding covers with null reserves."""
    scenarios = explode_rows(
        {"scenario": ASSUMED_STRESS, "inflation_shock": F.col("ext_inflation_shock")},
        {"scenario": BREAKEVEN, "inflation_shock": F.col("breakeven_shock")},
    )
    return (
        _filter_complete_covers(all_covers)
        .select("*", scenarios)
        .withColumn("stressed_reserve", reserve_at_shock(F.col("inflation_shock")))
        .transform(with_recovery)
        .select(
            *COVER_GRAIN,
            "scenario",
            "inflation_shock",
            "stressed_reserve",
            *LAYER_COLUMNS,
            "recovery",
            "net_benefit"
        )
    )


def cover_gaps(all_covers: DataFrame) -> DataFrame:
    """Return the covers that could not be valued or have no breakeven, each with a reason code."""
    reason = (
        F.when(F.col("null_reserves") > 0, "unprojected_cohorts")
        .when(F.col("premium").isNull(), "missing_cover_terms")
        .when(F.col("outcome") == UNREACHABLE, "no_breakeven")
    )
    return all_covers.select(*COVER_GRAIN, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def recovery_curve(
    all_covers: DataFrame, shock_pcts: Sequence[int] = range(21)
) -> DataFrame:
    """Compute each cover's recovery and the insurer's retained reserve at each shock, given in percent."""
    return (
        _filter_complete_covers(all_covers)
        .withColumn("shock_pct", F.explode(F.lit(list(shock_pcts))))
        .withColumn("stressed_reserve", reserve_at_shock(F.col("shock_pct") / 100))
        .transform(with_recovery)
        .withColumn("retained_reserve", F.col("stressed_reserve") - F.col("recovery"))
        .select(
            *COVER_GRAIN,
            "shock_pct",
            "stressed_reserve",
            "recovery",
            "net_benefit",
            "retained_reserve"
        )
    )


def breakeven_tail(projected: DataFrame) -> DataFrame:
    """Solve for the tail factor that exhausts each cover with no inflation shock.

    The tail factor changes the unpaid amounts, so each cover's row holds an array of its cohorts (six per rating group).
    """
    is_base = F.col("scenario") == BASE

    def reserve_at_tail(tail: Column) -> Column:
        return array_sum(
            F.col("cohorts"),
            lambda cohort: unpaid_amount(F.col("booked_method"), tail, cohort.getField),
        )

    return (
        projected.groupBy(
            *PORTFOLIO_KEY, F.col("method").alias("booked_method"), *PRICE_TERMS
        )
        .agg(
            F.sum(F.when(is_base, F.col("reserve"))).alias("booked_reserve"),
            F.count_if(F.col("reserve").isNull()).alias("null_reserves"),
            F.sort_array(
                F.collect_list(F.when(is_base, F.struct(*PRICING_COLUMNS)))
            ).alias("cohorts"),
        )
        .transform(_filter_complete_covers)
        .transform(with_layer)
        .filter(F.col("exhaustion").isNotNull())
        .transform(with_breakeven, "tail_factor", reserve_at_tail, TAIL_RANGE)
        .select(*COVER_GRAIN, "booked_reserve", "exhaustion", "outcome", "tail_factor")
    )


def recorded_covers(
    results: DataFrame, run_parameters: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct the cover for every recorded run, portfolio and method using only stored results and parameters.

    The exposure is derived by deflating the stressed reserves by the logged inflation shock. Covers with a missing
    ultimate, scenario or required parameter are excluded.

    Args:
        run_parameters: One row per run and portfolio, with the book-wide assumptions as columns.
    """
    keys = ["run_id", *PORTFOLIO_KEY, "method"]
    reserve = F.col("ultimate") - F.col("paid_to_date")
    shock = F.col("ext_inflation_shock")
    years_to_maturity = (
        F.greatest("accident_year", F.lit(settings.last_mature_year))
        - settings.last_mature_year
    )
    has_valid_params = (
        (shock > -1)
        & F.col("ext_tail_lag_years").isNotNull()
        & F.col("adc_exhaustion_pct").isNotNull()
    )
    lag = F.col("years_left") + F.col("ext_tail_lag_years")
    return (
        results.groupBy(*keys, years_to_maturity.alias("years_left"))
        .agg(
            F.sum(F.when(F.col("scenario") == BASE, reserve)).alias("booked"),
            F.sum(F.when(F.col("scenario") == EXTENSION, reserve)).alias("stressed"),
            F.count_if(F.col("ultimate").isNull()).alias("null_reserves"),
        )
        .join(run_parameters.filter(has_valid_params), ["run_id", *PORTFOLIO_KEY])
        .withColumns(
            {"lag": lag, "unpaid": apply_inflation(F.col("stressed"), shock, -lag)}
        )
        .groupBy(*keys, *PRICE_TERMS)
        .agg(
            F.sum("booked").alias("booked_reserve"),
            F.sum("stressed").alias("stressed_reserve"),
            _collect_exposure(),
            F.sum("null_reserves").alias("null_reserves"),
        )
        .transform(_filter_complete_covers)
        .dropna(subset=["booked_reserve", "stressed_reserve"])
        .transform(with_layer)
        .transform(with_recovery)
        .transform(with_breakeven, "breakeven_shock", reserve_at_shock, SHOCK_RANGE)
    )


def _collect_exposure() -> Column:
    """Collect per-age totals into the exposure array, sorted so that the summation order is deterministic."""
    entry = F.when(F.col("unpaid").isNotNull(), F.struct("lag", "unpaid"))
    return F.sort_array(F.collect_list(entry)).alias("exposure")


def _filter_complete_covers(all_covers: DataFrame) -> DataFrame:
    return all_covers.filter(F.col("null_reserves") == 0)
