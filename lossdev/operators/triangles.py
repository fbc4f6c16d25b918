"""Development triangles in long format: one row per cohort and development age.

Rows are aggregated by cohort and year first, so every window partition holds only a few rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import clip_lower, safe_divide
from lossdev.functions.dates import completed_months, development_age
from lossdev.functions.money import to_money_total, sum_money
from lossdev.operators.claims import latest_estimate
from lossdev.operators.headers import is_classified
from lossdev.operators.ledger import (
    HotSpots,
    deduplicate_entries,
    fails_entry_rule,
    flag_entry_rules,
    is_estimate,
    is_payment,
)
from lossdev.operators.relational import explode_rows, union_all
from lossdev.operators.skew import KEY_HASH, key_hash, skew_aware_join
from lossdev.schemas import MONEY_TOTAL
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import CELL_KEY, CLAIM_KEY, CLOSED, COHORT_KEY, GROUP_KEY


def first_cell_year(event_date: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the cohort's first valuation year ending on or after ``event_date``, or null if the date is null."""
    return F.when(
        event_date.isNotNull(),
        F.greatest(F.year(event_date), "accident_year", F.lit(settings.first_year)),
    )


def last_cell_year(settings: Settings = DEFAULTS) -> Column:
    """Return the last valuation year of a row's cohort."""
    capped_accident_year = F.least("accident_year", F.lit(settings.last_mature_year))
    return capped_accident_year + (len(settings.ages) - 1)


def paid_triangle(payments: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each cohort's incremental and cumulative paid amounts at each year-end from valid payments.

    A cohort's cells start at its first payment. Later years without payments get a zero increment, since omitting
    them would drop the cohort from that age's development factor.
    """
    year_window = Window.partitionBy(*COHORT_KEY).orderBy("paid_in")
    next_year_with_payments = F.coalesce(
        F.lead("paid_in").over(year_window), last_cell_year(settings) + 1
    )
    return (
        payments.withColumn(
            "paid_in", first_cell_year(F.col("transaction_date"), settings)
        )
        .filter(F.col("paid_in") <= last_cell_year(settings))
        .groupBy(*COHORT_KEY, "paid_in")
        .agg(F.sum("amount").alias("paid"))
        .withColumns(
            {
                "cumulative": F.sum("paid").over(year_window),
                "until": next_year_with_payments - 1,
            }
        )
        .withColumn("year", F.explode(F.sequence("paid_in", "until")))
        .select(
            *COHORT_KEY,
            development_age(F.col("accident_year"), F.col("year")).alias(
                "dev_age_months"
            ),
            to_money_total(
                F.when(F.col("year") == F.col("paid_in"), F.col("paid"))
            ).alias("incremental_paid"),
            to_money_total("cumulative").alias("cumulative_paid"),
        )
    )


def incurred_triangle(
    claims: DataFrame, valid_entries: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative paid plus outstanding case reserves for each cohort at each year-end.

    Estimates are snapshots and are not additive over time. Each claim's last estimate of the year is therefore
    converted to a delta from the previous one, which can be summed like payments.
    """
    claim_years = (
        valid_entries.filter(is_payment() | is_estimate())
        .groupBy(
            key_hash(CLAIM_KEY),
            *CLAIM_KEY,
            *COHORT_KEY,
            first_cell_year(F.col("transaction_date"), settings).alias("year"),
        )
        .agg(
            sum_money("amount", is_payment()).alias("paid"),
            latest_estimate()["amount"].alias("estimate"),
        )
    )
    prior_years_window = (
        Window.partitionBy(KEY_HASH, *CLAIM_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    estimate_delta = F.col("estimate") - F.coalesce(
        F.last("estimate", ignorenulls=True).over(prior_years_window), F.lit(0)
    )
    movements = claim_years.select(
        *COHORT_KEY, "year", "paid", estimate_delta.alias("case_change")
    )
    cells = _running_totals(
        claims,
        movements,
        {"cumulative_paid": "paid", "case_reserves": "case_change"},
        settings,
    )
    totals = cells.select(
        *CELL_KEY,
        *[
            to_money_total(name).alias(name)
            for name in ("cumulative_paid", "case_reserves")
        ],
    )
    return totals.withColumn(
        "incurred", to_money_total(F.col("cumulative_paid") + F.col("case_reserves"))
    )


def claim_count_triangle(claims: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each cohort's reported claims at each year-end, split into closed and open."""
    report_year = F.year("report_date")
    close_year = F.when(F.col("status") == CLOSED, F.year("close_date"))
    counts = (
        claims.groupBy(
            *COHORT_KEY, report_year.alias("reported_in"), close_year.alias("closed_in")
        )
        .count()
        .transform(_explode_year_ends, settings)
    )
    is_reported = F.col("reported_in") <= F.col("year")
    is_closed = is_reported & (F.col("closed_in") <= F.col("year"))
    reported_count = F.col("reported_claims")
    closed_count = F.col("closed_claims")
    return (
        counts.groupBy(
            *COHORT_KEY,
            development_age(F.col("accident_year"), F.col("year")).alias(
                "dev_age_months"
            ),
        )
        .agg(
            F.sum(F.when(is_reported, F.col("count")).otherwise(0)).alias(
                "reported_claims"
            ),
            F.sum(F.when(is_closed, F.col("count")).otherwise(0)).alias(
                "closed_claims"
            ),
        )
        .withColumns(
            {
                "open_claims": reported_count - closed_count,
                "closure_rate": safe_divide(closed_count, reported_count),
            }
        )
    )


def claim_age_triangle(
    staged_ledger: DataFrame, headers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a paid triangle from the uncleaned ledger, measuring development age from each claim's accident date.

    Includes every dated, positive payment whose raw header has a rating group. Ages with no payments have no cell.
    """
    claims = (
        headers.filter(F.col("rating_group").isNotNull())
        .select(*CLAIM_KEY, *COHORT_KEY, "accident_date")
        .distinct()
    )
    payments = skew_aware_join(staged_ledger.filter(is_payment()), claims, CLAIM_KEY)
    cells = _aggregate_by_claim_age(
        payments, settings, sum_money("amount_numeric").alias("incremental_paid")
    )
    return cells.withColumn(
        "cumulative_paid", _cumulative_sum_by_age("incremental_paid")
    )


def triangle_distortion(
    staged_ledger: DataFrame, claims: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each cell of :func:`claim_age_triangle` with the same cell from valid payments only, in a single pass."""
    ledger_skew = HotSpots.measure(staged_ledger)
    classified_claims = claims.filter(~F.col("rating_group_was_missing"))
    entries = deduplicate_entries(staged_ledger.filter(is_payment()), ledger_skew)
    flagged = flag_entry_rules(
        entries, classified_claims, settings, ledger_skew.claims, also=["accident_date"]
    )
    amount = F.col("amount_numeric")
    raw_total = sum_money(amount * F.col("copies"))
    clean_total = F.sum(F.when(~fails_entry_rule(), amount))
    clean_paid = F.when(F.col("clean").isNotNull(), _cumulative_sum_by_age("clean"))
    return (
        _aggregate_by_claim_age(
            flagged, settings, raw_total.alias("raw"), clean_total.alias("clean")
        )
        .select(
            *CELL_KEY,
            _cumulative_sum_by_age("raw").alias("raw_paid"),
            clean_paid.alias("clean_paid"),
        )
        .withColumn(
            "difference", (F.col("raw_paid") - F.col("clean_paid")).cast(MONEY_TOTAL)
        )
        .withColumn("difference_pct", 100 * safe_divide("difference", "clean_paid"))
    )


def triangle_matrix(triangle: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Pivot the paid triangle by age. Only incremental amounts are additive, so only they get row and column totals."""
    year = F.col("accident_year")
    increment = F.col("incremental_paid")
    measure_rows = explode_rows(
        {"accident_year": year, "measure": "incremental", "paid": increment},
        {
            "accident_year": year,
            "measure": "cumulative",
            "paid": F.col("cumulative_paid"),
        },
        {"accident_year": None, "measure": "incremental", "paid": increment},
    )

    def sum_paid(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("paid"))).cast(MONEY_TOTAL)

    return (
        triangle.filter(is_classified())
        .select(*GROUP_KEY, "dev_age_months", measure_rows)
        .groupBy(*COHORT_KEY, "measure")
        .agg(
            *[
                sum_paid(F.col("dev_age_months") == age).alias(f"age_{age}")
                for age in settings.ages
            ],
            sum_paid(F.col("measure") == "incremental").alias("row_total"),
        )
    )


def _aggregate_by_claim_age(
    payments: DataFrame, settings: Settings, *aggregates: Column
) -> DataFrame:
    """Aggregate positive payments by cohort and months since the claim's accident date, rounded up to whole years."""
    months = clip_lower(
        completed_months(F.col("accident_date"), F.col("transaction_date")), 1
    )
    return (
        payments.filter(F.col("amount_numeric") > 0)
        .groupBy(
            *COHORT_KEY, (F.ceil(months / 12) * 12).cast("int").alias("dev_age_months")
        )
        .agg(*aggregates)
        .filter(F.col("dev_age_months") <= settings.final_age_months)
    )


def _cumulative_sum_by_age(increment_column: str) -> Column:
    return to_money_total(
        F.sum(increment_column).over(
            Window.partitionBy(*COHORT_KEY).orderBy("dev_age_months")
        )
    )


def _explode_year_ends(cohorts: DataFrame, settings: Settings) -> DataFrame:
    """Explode each row into one row per valuation ``year`` of its cohort."""
    first_year = F.greatest("accident_year", F.lit(settings.first_year))
    last_year = last_cell_year(settings)
    return cohorts.filter(first_year <= last_year).withColumn(
        "year", F.explode(F.sequence(first_year, last_year))
    )


def _running_totals(
    claims: DataFrame, movements: DataFrame, totals: dict[str, str], settings: Settings
) -> DataFrame:
    """Compute running totals of yearly movements at each year-end, with cells for every cohort in ``claims``."""
    grid = _explode_year_ends(claims.select(*COHORT_KEY).distinct(), settings)
    cumulative_window = Window.partitionBy(*COHORT_KEY).orderBy("year")
    return (
        union_all([movements.filter(F.col("year") <= last_cell_year(settings)), grid])
        .groupBy(*COHORT_KEY, "year")
        .agg(*[F.sum(movement).alias(movement) for movement in totals.values()])
        .withColumns(
            {
                total: F.sum(movement).over(cumulative_window)
                for total, movement in totals.items()
            }
        )
        .withColumn(
            "dev_age_months", development_age(F.col("accident_year"), F.col("year"))
        )
    )
