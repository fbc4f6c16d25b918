"""Development factors and the Chain Ladder projection.

The triangle is first aggregated to one row per cohort. Factors are computed from sums over a rating group's few rows,
so a window function can attach them to every cohort and the triangle is read only once.

``partition_cols`` lists extra columns that distinguish versions of the same book, such as bootstrap replicates.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import safe_divide
from lossdev.operators.relational import explode_rows
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY


def filter_reserved_groups(df: DataFrame, assumptions: DataFrame) -> DataFrame:
    """Keep only the rows whose group has reserving assumptions."""
    return df.join(assumptions.select(*GROUP_KEY), GROUP_KEY, "left_semi")


def collapse_to_cohorts(
    triangle: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate to one row per cohort, with its latest diagonal and a ``paid_by_age`` array (null for missing ages)."""
    age = F.col("dev_age_months")
    paid = F.col("cumulative_paid")
    return triangle.groupBy(*COHORT_KEY).agg(
        F.max(age).alias("latest_dev_age_months"),
        F.max_by(paid, age).alias("paid_to_date"),
        F.array(
            *[F.max(F.when(age == months, paid)) for months in settings.ages]
        ).alias("paid_by_age"),
    )


def at_age(values: Column, age: Column) -> Column:
    """Return the element for ``age`` from an array indexed by development age."""
    return F.get(values, (age / 12).cast("int") - 1)


def development_factors(cohorts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the volume-weighted age-to-age factor (LDF) and cumulative development factor (CDF) per group and age."""
    counts = [F.count(paid).cast("int") for paid, _ in _adjacent_paid_pairs(settings)]
    factors = cohorts.groupBy(*GROUP_KEY).agg(
        F.array(*counts, F.lit(0)).alias("year_counts"),
        _ldfs(F.sum, settings).alias("ldfs"),
    )
    age_rows = [
        {
            "dev_age_months": age,
            "year_count": F.col("year_counts")[i],
            "ldf": F.col("ldfs")[i],
            "cdf": cdf,
        }
        for i, (age, cdf) in enumerate(zip(settings.ages, _cdfs(settings)))
    ]
    return factors.select(*GROUP_KEY, explode_rows(*age_rows))


def group_ldfs(
    settings: Settings = DEFAULTS, partition_cols: Sequence[str] = ()
) -> Column:
    """Return the age-to-age factors of a cohort's group, as an array indexed by development age."""
    return _ldfs(
        lambda paid: F.sum(paid).over(Window.partitionBy(*partition_cols, *GROUP_KEY)),
        settings,
    )


def with_cdf(
    cohorts: DataFrame,
    settings: Settings = DEFAULTS,
    partition_cols: Sequence[str] = (),
    fallback_col: str | None = None,
) -> DataFrame:
    """Add each cohort's ``cdf``: its group's cumulative factor from the cohort's latest age to the final age.

    Args:
        fallback_col: A column of :func:`group_ldfs` to use where a factor cannot be computed from the group's cohorts.
    """
    ldfs = group_ldfs(settings, partition_cols)
    return (
        cohorts.withColumn(
            "ldfs", F.zip_with(ldfs, fallback_col, F.nvl) if fallback_col else ldfs
        )
        .withColumn(
            "cdf", at_age(F.array(*_cdfs(settings)), F.col("latest_dev_age_months"))
        )
        .drop("ldfs")
    )


def chain_ladder(cohorts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Project each cohort's ultimate and reserve from paid to date; both are null if a required factor is missing."""
    paid = F.col("paid_to_date")
    return (
        with_cdf(cohorts, settings)
        .select(
            *COHORT_KEY,
            "latest_dev_age_months",
            paid,
            "cdf",
            (paid * F.col("cdf")).alias("ultimate"),
        )
        .withColumn("reserve", F.col("ultimate") - paid)
    )


def link_ratios(triangle: DataFrame) -> DataFrame:
    """Compute each cohort's link ratios, with its rating group's pooled LDF and cross-portfolio benchmark LDF.

    The benchmark is aggregated and joined back, because a window would sort all portfolios in only a few tasks.
    """
    pairs = _with_next_cell(triangle, next_paid="cumulative_paid").filter(
        F.col("next_paid").isNotNull()
    )
    pairs = pairs.withColumnRenamed("dev_age_months", "age_from")
    next_sum = F.sum("next_paid")
    paid_sum = F.sum("cumulative_paid")
    group_window = Window.partitionBy(*GROUP_KEY, "age_from")
    benchmarks = pairs.groupBy("rating_group", "age_from").agg(
        safe_divide(next_sum, paid_sum).alias("benchmark_ldf")
    )
    return (
        pairs.withColumn(
            "pooled_ldf",
            safe_divide(next_sum.over(group_window), paid_sum.over(group_window)),
        )
        .join(benchmarks, ["rating_group", "age_from"])
        .withColumn("link_ratio", safe_divide("next_paid", "cumulative_paid"))
        .select(*COHORT_KEY, "age_from", "link_ratio", "pooled_ldf", "benchmark_ldf")
    )


def actual_vs_expected(triangle: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the next year's actual payments with those predicted by the factors as of each past year-end.

    Each factor uses only earlier accident years, as those are the cohorts that had already passed that age at the time.
    """
    prior_years = (
        Window.partitionBy(*GROUP_KEY, "dev_age_months")
        .orderBy("accident_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    paid = F.col("cumulative_paid")
    next_paid = F.col("next_paid")
    ldf = safe_divide(
        F.sum(next_paid).over(prior_years),
        F.sum(F.when(next_paid.isNotNull(), paid)).over(prior_years),
    )
    return (
        _with_next_cell(
            triangle, next_paid="cumulative_paid", next_increment="incremental_paid"
        )
        .select(
            *COHORT_KEY,
            (
                F.col("accident_year") + (F.col("dev_age_months") / 12).cast("int") - 1
            ).alias("as_of_year"),
            "dev_age_months",
            paid.alias("paid_to_date"),
            ldf.alias("ldf"),
            (paid * (ldf - 1)).alias("expected_paid"),
            F.col("next_increment").alias("actual_paid"),
        )
        .filter(F.col("as_of_year") < settings.latest_year)
        .withColumn("actual_over_expected", safe_divide("actual_paid", "expected_paid"))
    )


def factor_distortion(distortion: DataFrame) -> DataFrame:
    """Compare each group's age-to-age factors computed from ``raw_paid`` and ``clean_paid`` over the same cells."""

    def compute_ldf(source: str) -> Column:
        paid, next_paid = _mask_incomplete_pair(
            F.col(f"{source}_paid"), F.col(f"next_{source}")
        )
        return safe_divide(F.sum(next_paid), F.sum(paid)).alias(f"{source}_ldf")

    return (
        _with_next_cell(distortion, next_raw="raw_paid", next_clean="clean_paid")
        .filter(F.col("next_raw").isNotNull())
        .groupBy(*GROUP_KEY, F.col("dev_age_months").alias("age_from"))
        .agg(compute_ldf("raw"), compute_ldf("clean"))
        .withColumn("raw_over_clean", safe_divide("raw_ldf", "clean_ldf"))
    )


def _with_next_cell(triangle: DataFrame, **measures: str) -> DataFrame:
    """Add each measure's value twelve months later under the given name, or null if the cohort has no such cell."""
    age_window = Window.partitionBy(*COHORT_KEY).orderBy("dev_age_months")
    is_adjacent = (
        F.lead("dev_age_months").over(age_window) == F.col("dev_age_months") + 12
    )
    lead_cols = {
        name: F.when(is_adjacent, F.lead(measure).over(age_window))
        for name, measure in measures.items()
    }
    return triangle.repartition(*GROUP_KEY).withColumns(lead_cols)


def _mask_incomplete_pair(paid: Column, next_paid: Column) -> tuple[Column, Column]:
    """Set both values to null if either is null, so a cohort contributes to a factor only if it has both ages."""
    return F.when(next_paid.isNotNull(), paid), F.when(paid.isNotNull(), next_paid)


def _adjacent_paid_pairs(settings: Settings) -> list[tuple[Column, Column]]:
    """Return a cohort's cumulative paid amounts for each pair of consecutive ages."""
    paid_by_age = F.col("paid_by_age")
    paid = [paid_by_age[i] for i in range(len(settings.ages))]
    return [_mask_incomplete_pair(*pair) for pair in pairwise(paid)]


def _ldfs(sum_fn: Callable[[Column], Column], settings: Settings) -> Column:
    """Return the age-to-age factors as an array, each a ratio of sums over the cohorts that have both ages."""
    factors = [
        safe_divide(sum_fn(next_paid), sum_fn(paid))
        for paid, next_paid in _adjacent_paid_pairs(settings)
    ]
    return F.array(*factors, F.lit(None).cast("double"))


def _cdfs(settings: Settings) -> list[Column]:
    """Return the cumulative factor from each age to the final age. A null LDF propagates to all earlier ages."""
    ldfs, cdfs = F.col("ldfs"), [F.lit(1.0)]
    for i in reversed(range(len(settings.ages) - 1)):
        cdfs.insert(0, ldfs[i] * cdfs[0])
    return cdfs
