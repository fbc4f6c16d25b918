"""Claim-level facts (financial totals, handler assignment and durations) and their related dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.dates import completed_months
from lossdev.functions.money import to_money_total
from lossdev.operators.ledger import is_estimate, is_payment
from lossdev.operators.skew import KEY_HASH, Crowding, key_hash
from lossdev.schemas import get_column_names
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import (
    CLAIM_KEY,
    CLOSED,
    GROUP_KEY,
    HANDLER_ROLE,
    OPEN,
    PORTFOLIO_KEY,
)


def latest_estimate() -> Column:
    """Aggregate to the latest case reserve, as a struct. The highest transaction id breaks ties on date."""
    return F.max(
        F.when(is_estimate(), F.struct("transaction_date", "transaction_id", "amount"))
    )


def with_claim_totals(
    claims: DataFrame, valid_ledger: DataFrame, with_case_reserve: bool = True
) -> DataFrame:
    """Add each claim's total paid, payment and transaction counts, and latest case reserve, defaulting to zero.

    Args:
        with_case_reserve: Whether to include the case reserve, the only measure that requires transaction ids.
    """
    aggs = {
        "cumulative_paid": F.sum(F.when(is_payment(), F.col("amount"))),
        "payment_count": F.count_if(is_payment()),
        "transaction_count": F.count("*"),
    }
    if with_case_reserve:
        aggs["latest_case_reserve"] = latest_estimate()["amount"]
    totals = valid_ledger.groupBy(key_hash(CLAIM_KEY), *CLAIM_KEY).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    joined = claims.select("*", key_hash(CLAIM_KEY)).join(
        totals, [KEY_HASH, *CLAIM_KEY], "left"
    )
    return joined.drop(KEY_HASH).fillna(0, list(aggs))


def incurred() -> Column:
    """Return a claim's incurred amount: cumulative paid plus the latest case reserve."""
    return to_money_total(F.col("cumulative_paid") + F.col("latest_case_reserve"))


def handler_pools(staff: DataFrame) -> DataFrame:
    """Return the claims handlers with their assigned portfolio and rating group."""
    handlers = staff.filter(F.col("role") == HANDLER_ROLE)
    return handlers.select(
        "handler_id",
        "name",
        *PORTFOLIO_KEY,
        F.col("assigned_rating_group").alias("rating_group")
    )


def pool_sizes(staff: DataFrame) -> DataFrame:
    """Count claims handlers per portfolio and rating group. Groups without handlers are omitted."""
    return (
        handler_pools(staff)
        .groupBy(*GROUP_KEY)
        .agg(F.count("*").cast("int").alias("pool_size"))
    )


def with_handlers(
    claims: DataFrame, staff: DataFrame, group_skew: Crowding | None = None
) -> DataFrame:
    """Add ``handler_id``, ``handler_name`` and ``pool_size``, all null for a claim whose group has no handlers.

    Each pool is sorted by handler id and indexed by an MD5-based hash of the claim id modulo the pool size, so
    assignment is deterministic across rebuilds, on Spark or any other engine.

    Args:
        group_skew: Precomputed skew statistics by portfolio and group, for when ``claims`` is too costly to measure.
    """
    sorted_pool = F.sort_array(F.collect_list(F.struct("handler_id", "name"))).alias(
        "pool"
    )
    pools = handler_pools(staff).groupBy(*GROUP_KEY).agg(sorted_pool)
    claim_hash = F.conv(F.substring(F.md5("claim_id"), 1, 8), 16, 10).cast("long")
    pool_size = F.array_size("pool")
    joined = (group_skew or Crowding.measure(claims, GROUP_KEY)).join(
        claims, pools, "left"
    )
    handler = F.get("pool", F.try_mod(claim_hash, pool_size).cast("int"))
    handler_cols = {
        "pool_size": pool_size,
        "handler_id": handler["handler_id"],
        "handler_name": handler["name"],
    }
    return joined.withColumns(handler_cols).drop("pool")


def with_age(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each claim's development age: completed months from the accident date to the valuation date."""
    age = completed_months(F.col("accident_date"), F.lit(settings.valuation_date))
    return claims.withColumn("dev_age_months_at_valuation", age)


def claim_fact(
    assigned_claims: DataFrame, valid_ledger: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the claim fact table from cleaned headers with assigned handlers, adding totals and age at valuation."""
    return with_age(with_claim_totals(assigned_claims, valid_ledger), settings).select(
        *get_column_names("fct_claim")
    )


def with_durations(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the days from report to closure for closed claims, and to the valuation date for open ones."""
    status = F.col("status")
    return claims.withColumns(
        {
            "time_to_settle_days": F.when(
                status == CLOSED, F.datediff("close_date", "report_date")
            ),
            "open_claim_age_days": F.when(
                status == OPEN,
                F.datediff(F.lit(settings.valuation_date), "report_date"),
            ),
        }
    )


def is_mature(settings: Settings = DEFAULTS) -> Column:
    """Return whether the accident year has reached the final development age."""
    return F.col("accident_year") <= settings.last_mature_year


def accident_year_dim(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the accident year dimension: one row per portfolio and accident year, with a maturity flag."""
    return (
        claims.select(*PORTFOLIO_KEY, "accident_year")
        .distinct()
        .withColumn("is_mature", is_mature(settings))
    )


def find_rows_outside_accident_years(
    ledger: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the ledger rows dated before the earliest accident year or after the latest."""
    first_year, last_year = headers.agg(
        F.year(F.min("accident_date")), F.year(F.max("accident_date"))
    ).first()
    return ledger.filter(
        ~F.year("transaction_date").between(F.lit(first_year), F.lit(last_year))
    )


def date_dim(claims: DataFrame, valid_ledger: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day of the full calendar years spanned by the claims and valid ledger."""
    header_dates = claims.select(
        F.explode(F.array("accident_date", "report_date", "close_date")).alias("day")
    )
    year_range = header_dates.union(valid_ledger.select("transaction_date")).agg(
        F.year(F.min("day")).alias("first_year"),
        F.year(F.max("day")).alias("last_year"),
    )
    year = F.col("calendar_year")
    calendar_date = F.col("calendar_date")
    # Generate dates as offsets from 1 January, because a sequence of dates would depend on the time zone.
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    days_in_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    return (
        year_range.select(
            F.explode(F.sequence("first_year", "last_year")).alias("calendar_year")
        )
        .withColumn("day_of_year", F.explode(F.sequence(F.lit(1), days_in_year)))
        .withColumn("calendar_date", F.date_add(year_start, F.col("day_of_year") - 1))
        .select(
            calendar_date,
            year,
            F.month(calendar_date).alias("month_no"),
            F.date_format(calendar_date, "MMMM").alias("month_name"),
            F.quarter(calendar_date).alias("quarter_no"),
            F.concat(F.lit("Qtr "), F.quarter(calendar_date).cast("string")).alias(
                "quarter_name"
            ),
            F.dayofmonth(calendar_date).alias("day_of_month"),
        )
    )
