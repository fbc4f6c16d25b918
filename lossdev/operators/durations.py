"""Claim settlement duration statistics.

Durations are whole days, so each group is pre-aggregated to a count per duration before computing statistics.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.bisection import bisect, array_sum
from lossdev.operators.headers import is_classified
from lossdev.vocabulary import GROUP_KEY

SETTLED = "time_to_settle_days"
STILL_OPEN = "open_claim_age_days"
DENSITY_GRID = range(0, 2191, 30)
BANDWIDTH_DAYS = 30.0

# Beyond this many bandwidths the kernel is under 1e-17 of its peak, which is negligible at double precision.
KERNEL_CUTOFF_BANDWIDTHS = 9

# Search bounds for the Weibull shape. Bisection runs on a log scale and converges to about twelve digits.
SHAPE_RANGE = (1e-3, 1e9)
SHAPE_BISECTION_ITERATIONS = 45


def duration_counts(durations: DataFrame) -> DataFrame:
    """Count ``claims`` by group, ``measure`` and duration in ``days``."""
    return (
        durations.filter(is_classified())
        .unpivot(GROUP_KEY, [SETTLED, STILL_OPEN], "measure", "days")
        .filter(F.col("days").isNotNull())
        .groupBy(*GROUP_KEY, "measure", "days")
        .agg(F.count("*").alias("claims"))
    )


def duration_distribution(counts: DataFrame) -> DataFrame:
    """Compute the exact quartiles, mean and range of settlement time per group."""
    days, claims = F.col("days"), F.col("claims")
    quartiles = F.percentile(
        days, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), claims
    )
    return (
        counts.filter(F.col("measure") == SETTLED)
        .groupBy(*GROUP_KEY)
        .agg(
            F.sum(claims).alias("claim_count"),
            F.min(days).alias("min_days"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(["q1_days", "median_days", "q3_days"])
            ],
            F.max(days).alias("max_days"),
            (F.sum(days * claims) / F.sum(claims)).alias("mean_days"),
        )
    )


def duration_density(
    counts: DataFrame, grid: range = DENSITY_GRID, bandwidth: float = BANDWIDTH_DAYS
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate on ``grid`` per group and measure, weighting claims equally."""
    curve_key = [*GROUP_KEY, "measure"]
    days, last_step = F.col("days"), len(grid) - 1

    def nearest_step(day: Column) -> Column:
        return F.least(
            F.greatest(F.rint((day - grid.start) / grid.step), F.lit(0)),
            F.lit(last_step),
        ).cast("int")

    # Explode each duration to nearby grid points only. The shortest covers the full grid so the curve has no gaps.
    cutoff_days = KERNEL_CUTOFF_BANDWIDTHS * bandwidth
    nearby_steps = F.sequence(
        nearest_step(days - cutoff_days), nearest_step(days + cutoff_days)
    )
    steps = F.when(
        days == F.col("shortest"), F.sequence(F.lit(0), F.lit(last_step))
    ).otherwise(nearby_steps)
    distance = (F.col("at_days") - days) / bandwidth
    curve_window = Window.partitionBy(*curve_key)
    return (
        counts.withColumn("claim_count", F.sum("claims").over(curve_window))
        .withColumn("shortest", F.min(days).over(curve_window))
        .withColumn("step", F.explode(steps))
        .withColumn("at_days", grid.start + grid.step * F.col("step"))
        .groupBy(*curve_key, "at_days", "claim_count")
        .agg(F.sum(F.col("claims") * F.exp(-distance * distance / 2)).alias("weight"))
        .withColumn(
            "density",
            F.col("weight")
            / (F.col("claim_count") * bandwidth * math.sqrt(2 * math.pi)),
        )
        .drop("weight")
    )


def settlement_time_fit(counts: DataFrame, min_distinct: int = 10) -> DataFrame:
    """Fit a Weibull distribution to each group's settlement times by maximum likelihood, right-censoring open claims.

    For a given shape the optimal scale has a closed form, which leaves a root search on an increasing function of
    the shape. Times are normalised by the group maximum to avoid overflow. A group needs at least ``min_distinct``
    distinct settlement times to be fitted.
    """
    is_closed = F.col("measure") == SETTLED
    claims = F.col("claims")
    closed_claims = F.when(is_closed, claims).otherwise(0)
    group_stats = (
        counts.filter(F.col("days") >= 0)
        .withColumn("log_time", F.log1p("days"))
        .withColumn(
            "log_longest", F.max("log_time").over(Window.partitionBy(*GROUP_KEY))
        )
        .withColumn("log_time", F.col("log_time") - F.col("log_longest"))
        .groupBy(*GROUP_KEY, "log_longest")
        .agg(
            F.sum(closed_claims).alias("closed_claims"),
            F.sum(claims - closed_claims).alias("open_claims"),
            F.count_if(is_closed).alias("distinct_times"),
            F.try_divide(
                F.sum(closed_claims * F.col("log_time")), F.sum(closed_claims)
            ).alias("mean_log_time"),
            F.sort_array(
                F.collect_list(
                    F.struct("log_time", claims.cast("double").alias("claims"))
                )
            ).alias("times"),
        )
    )

    def power_sum(
        shape: Column, factor: Callable[[Column], Column | int] = lambda log_time: 1
    ) -> Column:
        """Sum ``time ** shape * factor(log_time)`` over all claims in the group."""
        return array_sum(
            F.col("times"),
            lambda t: t["claims"]
            * F.exp(shape * t["log_time"])
            * factor(t["log_time"]),
        )

    def is_past_optimum(log_shape: Column) -> Column:
        shape = F.exp(log_shape)
        return (
            power_sum(
                shape, lambda log_time: log_time - F.col("mean_log_time") - 1 / shape
            )
            >= 0
        )

    shape = F.col("shape")
    fitted_shape = F.exp(
        bisect(is_past_optimum, *map(math.log, SHAPE_RANGE), SHAPE_BISECTION_ITERATIONS)
    )
    return (
        group_stats.withColumn(
            "shape", F.when(F.col("distinct_times") >= min_distinct, fitted_shape)
        )
        .withColumn(
            "scale_days",
            F.exp("log_longest")
            * F.pow(F.try_divide(power_sum(shape), "closed_claims"), 1 / shape),
        )
        .withColumn(
            "median_days", F.col("scale_days") * F.pow(F.lit(math.log(2)), 1 / shape)
        )
        .select(
            *GROUP_KEY,
            "closed_claims",
            "open_claims",
            "shape",
            "scale_days",
            "median_days",
        )
    )
