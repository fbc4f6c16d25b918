"""Inject known defects into a copy of clean data, so that data quality checks can be scored against ground truth.

Each record gets one seeded random draw, and each defect type maps to a disjoint range of draws. A record therefore
gets at most one defect, and the same seed selects the same records regardless of row order. Every ``corrupt_*``
function returns its table with the defect log columns appended, which are null for unmodified rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.draws import uniform
from lossdev.operators.ledger import is_payment
from lossdev.operators.premium import cohort_key
from lossdev.operators.relational import union_all
from lossdev.operators.skew import MAY_MATCH, flag_candidate_matches
from lossdev.schemas import MONEY, get_column_names
from lossdev.settings import DEFAULTS, Settings
from lossdev.sources.scratch import materialise
from lossdev.vocabulary import COHORT_KEY, PORTFOLIO_KEY

LOG_COLUMNS = ["record_key", "issue_type", "old_value", "new_value"]

# Placeholder strings that source systems emit for a missing amount.
PLACEHOLDERS = ["N/A", "-", ""]


@dataclass(frozen=True)
class DefectRates:
    """Defect rates as fractions of claims, payments or transactions, plus the fixed-count defects per portfolio."""

    missing_rating_group: float = 0.002
    missing_report_date: float = 0.004
    decimal_point_error: float = 0.005
    negative_payment: float = 0.002
    text_placeholder: float = 0.003
    duplicate_transaction: float = 0.003
    orphans_per_portfolio: int = 3
    days_late: tuple[int, ...] = (30, 60, 90)


DEFAULT_RATES = DefectRates()


def corrupt_headers(
    claims: DataFrame, seed: int, rates: DefectRates = DEFAULT_RATES
) -> DataFrame:
    """Set the rating group or report date to null on a random sample of claims."""
    issue_type = _assign_defect_by_band(
        uniform(seed, "claim_id"),
        {
            "missing_rating_group": (rates.missing_rating_group, F.lit(True)),
            "missing_report_date": (
                rates.missing_report_date,
                F.col("report_date").isNotNull(),
            ),
        },
    )
    edits = {
        "missing_rating_group": ("rating_group", F.lit(None)),
        "missing_report_date": ("report_date", F.lit(None)),
    }
    return _apply_defects(
        claims.withColumn("issue_type", issue_type),
        edits,
        F.col("claim_id"),
        "claims_header",
    )


def corrupt_ledger(
    valid: DataFrame,
    claims: DataFrame,
    seed: int,
    rates: DefectRates = DEFAULT_RATES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Inject decimal point errors, negative payments, placeholders, duplicates, orphan claim ids and future dates.

    Only the few candidate rows are joined, modified and materialised; all others pass through from ``valid``,
    which is read several times.
    """
    with_draws = valid.withColumn("draw", uniform(seed, "transaction_id"))
    sampled_issue = _assign_defect_by_band(
        F.col("draw"),
        {
            "text_placeholder": (rates.text_placeholder, F.lit(True)),
            "duplicate_transaction": (rates.duplicate_transaction, F.lit(True)),
            "decimal_point_error": (rates.decimal_point_error, is_payment()),
            "negative_payment": (rates.negative_payment, is_payment()),
        },
    )
    # Rate-based ranges start at 0, so assign fixed-count defects to each portfolio's highest draws.
    top_draws = materialise(
        _select_top_draws(
            with_draws,
            rates.orphans_per_portfolio + len(rates.days_late),
            "transaction_id",
        )
    )
    late_rank = F.col("pick") - rates.orphans_per_portfolio
    assigned_issue = (
        F.when(late_rank <= 0, "orphan_claim_id")
        .when(late_rank > 0, "date_out_of_bounds")
        .otherwise(sampled_issue)
    )

    amount = F.col("money")
    variant_draw = uniform(seed + 1, "transaction_id")
    scaled_up = (amount * 10).try_cast(MONEY)
    scaled_down = (amount * Decimal("0.1")).cast(MONEY)
    misscaled = F.when(
        (variant_draw < 0.5) | (scaled_down == 0), F.coalesce(scaled_up, scaled_down)
    ).otherwise(scaled_down)
    days_late = F.get(F.lit(list(rates.days_late)).cast("array<int>"), late_rank - 1)
    edits = {
        "text_placeholder": (
            "amount",
            F.get(F.lit(PLACEHOLDERS), (variant_draw * len(PLACEHOLDERS)).cast("int")),
        ),
        "decimal_point_error": ("amount", misscaled.cast("string")),
        "negative_payment": ("amount", (-amount).cast("string")),
        "orphan_claim_id": (
            "claim_id",
            _generate_unused_id(claims, "claim_id", "ORPHAN"),
        ),
        "date_out_of_bounds": (
            "transaction_date",
            F.date_add(F.lit(settings.valuation_date), days_late),
        ),
        "duplicate_transaction": (
            "transaction_id",
            _generate_unused_id(valid, "transaction_id", "DUP"),
        ),
    }
    # Explode each row marked for duplication into two: the unmodified original and a copy that gets a new id.
    issue_type = F.col("issue_type")
    versions = F.when(
        issue_type == "duplicate_transaction", F.array(F.lit(None), issue_type)
    ).otherwise(F.array(issue_type))
    amount_cols = {"money": F.col("amount"), "amount": F.col("amount").cast("string")}
    flagged = flag_candidate_matches(
        with_draws, top_draws, ["transaction_id"]
    ).withColumns(amount_cols)
    is_candidate = F.col(MAY_MATCH) | sampled_issue.isNotNull()
    marked = (
        flagged.filter(is_candidate)
        .join(top_draws, "transaction_id", "left")
        .withColumn("issue_type", assigned_issue)
        .withColumn("issue_type", F.explode(versions))
    )
    corrupted = materialise(
        _apply_defects(marked, edits, F.col("transaction_id"), "claims_transactions")
    )
    return union_all(
        [
            corrupted,
            flagged.filter(~is_candidate).select(
                *get_column_names("claims_transactions")
            ),
        ]
    )


def corrupt_premium(clean_premium: DataFrame, seed: int) -> DataFrame:
    """Set one non-null premium per portfolio to null."""
    premium = clean_premium.withColumn(
        "earned_premium_000", F.col("earned_premium_000").cast("decimal(18,4)")
    )
    marked = _mark_one_per_portfolio(
        premium, F.col("earned_premium_000").isNotNull(), seed, "missing_value"
    )
    return _apply_defects(
        marked,
        {"missing_value": ("earned_premium_000", F.lit(None))},
        cohort_key(),
        "earned_premium",
    )


def corrupt_rates(clean_rates: DataFrame, seed: int) -> DataFrame:
    """Multiply one rate change per portfolio by 100, as if it had been entered as a percentage."""
    rates = clean_rates.withColumn(
        "rate_change", F.col("rate_change").cast("decimal(12,6)")
    )
    as_percentage = (F.col("rate_change") * 100).try_cast("decimal(12,6)")
    marked = _mark_one_per_portfolio(
        rates, as_percentage != 0, seed + 1, "magnitude_error"
    )
    return _apply_defects(
        marked,
        {"magnitude_error": ("rate_change", as_percentage)},
        cohort_key(),
        "rate_changes",
    )


def build_defect_log(corrupted_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per injected defect, given the corrupted tables keyed by name."""
    return union_all(
        df.filter(F.col("issue_type").isNotNull()).select(
            F.lit(table).alias("table_name"), *LOG_COLUMNS
        )
        for table, df in corrupted_tables.items()
    )


def _assign_defect_by_band(
    draw: Column, bands: Mapping[str, tuple[float, Column]]
) -> Column:
    """Return the defect type whose range contains ``draw`` if the row is eligible for it, otherwise null."""
    issue_type = F.lit(None).cast("string")
    start = 0.0
    for name, (rate, is_eligible) in bands.items():
        issue_type = F.when(
            is_eligible & (draw >= start) & (draw < start + rate), name
        ).otherwise(issue_type)
        start += rate
    if start > 1:
        raise ValueError(f"the rates of {', '.join(bands)} add up to more than 1")
    return issue_type


def _select_top_draws(df: DataFrame, top_n: int, key: str) -> DataFrame:
    """Return the keys of each portfolio's highest draws, ranked in ``pick``. Each task keeps only its local top N."""
    draw_rank = F.row_number().over(
        Window.partitionBy(*PORTFOLIO_KEY).orderBy(F.desc("draw"), key)
    )
    return df.select(key, draw_rank.alias("pick")).filter(F.col("pick") <= top_n)


def _mark_one_per_portfolio(
    cohorts: DataFrame, is_eligible: Column, seed: int, issue_type: str
) -> DataFrame:
    sort_cols = [
        F.when(is_eligible, uniform(seed, *COHORT_KEY)).desc_nulls_last(),
        *COHORT_KEY,
    ]
    is_first = (
        F.row_number().over(Window.partitionBy(*PORTFOLIO_KEY).orderBy(*sort_cols)) == 1
    )
    return cohorts.withColumn("issue_type", F.when(is_first & is_eligible, issue_type))


def _generate_unused_id(df: DataFrame, column: str, tag: str) -> Column:
    """Generate a per-transaction id that sorts after the current maximum, so it cannot collide with existing ids."""
    max_id = df.agg(F.max(column)).first()[0]
    return F.concat(F.lit(f"{max_id}-{tag}-"), F.col("transaction_id"))


def _apply_defects(
    marked: DataFrame, edits: Mapping[str, tuple[str, Column]], key: Column, table: str
) -> DataFrame:
    """Apply each row's edit, given as (column, new value) per defect type, and record the old and new values."""
    columns = {name: F.col(name) for name in get_column_names(table)}
    old_values, new_values = [], []
    for issue_type, (column, value) in edits.items():
        has_issue = F.col("issue_type") == issue_type
        old_values.append(F.when(has_issue, F.col(column).cast("string")))
        new_values.append(F.when(has_issue, value.cast("string")))
        columns[column] = F.when(has_issue, value).otherwise(columns[column])
    corrupted = marked.select(
        *[value.alias(name) for name, value in columns.items()],
        "issue_type",
        F.coalesce(*old_values).alias("old_value"),
        F.coalesce(*new_values).alias("new_value"),
    )
    return corrupted.withColumn(
        "record_key", F.when(F.col("issue_type").isNotNull(), key)
    )
