"""Group and filter fact tables by dimension attributes.

Facts are aggregated to the grain of their dimension keys before any dimension is joined, so no join has a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import safe_divide
from lossdev.functions.dates import development_age
from lossdev.functions.money import sum_money
from lossdev.operators.claims import is_mature
from lossdev.operators.headers import is_classified
from lossdev.operators.history import recorded_reserve
from lossdev.operators.relational import aggregate_by_grain, union_all
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import GROUP_KEY

CALENDAR_PARTS = {"calendar_year": F.year, "quarter_no": F.quarter, "month_no": F.month}
PERIOD_GRAINS = ["all", "year", "quarter", "month"]
NON_ADDITIVE_DIMENSIONS = ["run_id", "method", "scenario"]
RESERVE_GRAINS = {
    "age": ("rating_group", "is_mature", "dev_age_months"),
    "group": ("rating_group",),
    "maturity": ("is_mature",),
}


def _calendar_columns(date_column: str) -> list[Column]:
    return [
        extract(date_column).alias(name) for name, extract in CALENDAR_PARTS.items()
    ]


def _rollup_by_period(
    monthly_totals: DataFrame, by: Sequence[str], **measures: Column
) -> DataFrame:
    calendar_columns = list(CALENDAR_PARTS)
    grains = {
        name: [*by, *calendar_columns[:depth]]
        for depth, name in enumerate(PERIOD_GRAINS)
    }
    totals = aggregate_by_grain(
        monthly_totals,
        grains,
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return totals.select(*by, "grain", *calendar_columns, *measures)


def star_slice(
    claims: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = ("rating_group", "is_mature"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate claims by accident date and payments by transaction date, per month, quarter, year and overall.

    Args:
        by: Grouping columns shared by both fact tables. ``is_mature`` is derived from the accident year.
    """

    def aggregate_monthly(
        facts: DataFrame, date_column: str, *measures: Column
    ) -> DataFrame:
        classified = facts.filter(is_classified()).withColumn(
            "is_mature", is_mature(settings)
        )
        return classified.groupBy(*by, *_calendar_columns(date_column)).agg(*measures)

    monthly_totals = union_all(
        [
            aggregate_monthly(
                claims, "accident_date", F.count("*").alias("claim_count")
            ),
            aggregate_monthly(
                payments,
                "transaction_date",
                F.count("*").alias("payment_count"),
                F.sum("amount").alias("paid"),
            ),
        ]
    )
    counts = {
        name: F.zeroifnull(F.sum(name)) for name in ("claim_count", "payment_count")
    }
    return _rollup_by_period(monthly_totals, by, **counts, paid=sum_money("paid"))


def payment_slice(
    payments: DataFrame,
    claims: DataFrame,
    by: Sequence[str] = (*GROUP_KEY, "handler_id", "handler_name"),
    where: Column | str = "true",
) -> DataFrame:
    """Aggregate payments and count the distinct claims paid, per month, quarter, year and overall.

    Each claim is counted only in its first payment month of each period, which makes the distinct counts additive.

    Args:
        claims: One row per claim, with any attributes of the claim, its group or its handler.
        by: The attributes to group by.
        where: A filter on those attributes and the calendar columns.
    """
    monthly_payments = payments.groupBy(
        "claim_id", *_calendar_columns("transaction_date")
    ).agg(F.count("*").alias("month_payments"), F.sum("amount").alias("month_paid"))
    claim_months = monthly_payments.join(
        claims.filter(is_classified()), "claim_id"
    ).filter(where)
    calendar_columns = list(CALENDAR_PARTS)
    claim_window = Window.partitionBy("claim_id", *by).orderBy(*calendar_columns)
    period_keys = {
        grain: F.array(F.lit(0), *calendar_columns[:depth])
        for depth, grain in enumerate(PERIOD_GRAINS)
    }
    first_month_flags = {
        f"first_in_{grain}": ~key.eqNullSafe(F.lag(key).over(claim_window))
        for grain, key in period_keys.items()
    }
    sums = [F.sum(name).alias(name) for name in ("month_payments", "month_paid")]
    totals = (
        claim_months.withColumns(first_month_flags)
        .groupBy(*by, *calendar_columns)
        .agg(*sums, *[F.count_if(n).alias(n) for n in first_month_flags])
    )
    # Co-locate each group's months so that coarser periods are fully aggregated before their shuffle.
    period_totals = _rollup_by_period(
        totals.repartition(*by) if by else totals,
        by,
        payment_count=F.sum("month_payments"),
        paid=sum_money("month_paid"),
        **{name: F.sum(name) for name in first_month_flags},
    )
    claims_paid = F.coalesce(
        *[
            F.when(F.col("grain") == grain, F.col(f"first_in_{grain}"))
            for grain in period_keys
        ]
    )
    return period_totals.select(
        *by,
        "grain",
        *calendar_columns,
        "payment_count",
        claims_paid.alias("claims_paid"),
        "paid",
    )


def reserve_slice(
    results: DataFrame,
    registry: DataFrame,
    grains: Mapping[str, Sequence[str]] = RESERVE_GRAINS,
    where: Column | str = "true",
    rating_groups: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate each registered run across portfolios, at each grain and ``all``, with shares of the total reserve.

    Args:
        grains: Named grouping sets drawn from ``rating_group``, ``accident_year``, ``is_mature``, ``dev_age_months``
            and, if the ``rating_groups`` dimension is provided, ``group_label``.
        where: A filter on those attributes, the method and scenario, and the run's ID, label, source and promotion flag.
    """
    has_ultimate = F.col("ultimate").isNotNull()
    run_attributes = ["run_label", "trend_source", "is_promoted"]
    measures = {
        "cohorts": F.count("*"),
        "unprojected_cohorts": F.count_if(~has_ultimate),
        "paid": F.sum(F.when(has_ultimate, F.col("paid_to_date"))),
        "ultimate": F.sum("ultimate"),
        "reserve": F.sum(recorded_reserve()),
    }
    age = development_age(
        F.greatest("accident_year", F.lit(settings.last_mature_year)),
        F.lit(settings.latest_year),
    )
    yearly_totals = (
        results.filter(is_classified())
        .groupBy(*NON_ADDITIVE_DIMENSIONS, "rating_group", "accident_year")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(
            registry.withColumnRenamed("label", "run_label").select(
                "run_id", *run_attributes
            ),
            "run_id",
        )
        .withColumns({"is_mature": is_mature(settings), "dev_age_months": age})
    )
    if rating_groups is not None:
        labels = rating_groups.groupBy("rating_group").agg(
            F.min("label").alias("group_label")
        )
        yearly_totals = yearly_totals.join(labels, "rating_group", "left")
    grouping_sets = {
        name: [*NON_ADDITIVE_DIMENSIONS, *run_attributes, *grain]
        for name, grain in {**grains, "all": ()}.items()
    }
    totals = aggregate_by_grain(
        yearly_totals.filter(where),
        grouping_sets,
        *[F.sum(name).alias(name) for name in measures],
    )
    total_reserve = F.max(F.when(F.col("grain") == "all", F.col("reserve"))).over(
        Window.partitionBy(*NON_ADDITIVE_DIMENSIONS)
    )
    attributes = dict.fromkeys(name for grain in grains.values() for name in grain)
    share = safe_divide("reserve", total_reserve).alias("reserve_share")
    return totals.select(
        *NON_ADDITIVE_DIMENSIONS,
        "grain",
        *attributes,
        *run_attributes,
        *measures,
        share,
    )


def dimension_usage(
    rating_groups: DataFrame, ages: DataFrame, facts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per loaded or referenced dimension member, with a row count column named after each fact table."""
    dimension_keys = {
        "dim_rating_group": "rating_group",
        "dim_development_age": "dev_age_months",
    }

    def extract_members(df: DataFrame, *columns: Column | str) -> DataFrame:
        member_structs = [
            F.struct(
                F.lit(dimension).alias("dimension"),
                F.col(key).cast("string").alias("member"),
            )
            for dimension, key in dimension_keys.items()
            if key in df.columns
        ]
        return df.select(F.inline(F.array(*member_structs)), *columns)

    is_loaded = F.lit(True).alias("is_loaded")
    member_dfs = [
        extract_members(rating_groups, is_loaded, "label"),
        extract_members(ages, is_loaded, "sequence_order"),
    ]
    member_dfs += [
        extract_members(df, F.lit(True).alias(name)) for name, df in facts.items()
    ]
    return (
        union_all(member_dfs)
        .groupBy("dimension", "member")
        .agg(
            (F.count("is_loaded") > 0).alias("is_loaded"),
            *[F.min(name).alias(name) for name in ("label", "sequence_order")],
            *[F.count(name).alias(name) for name in facts],
        )
    )
