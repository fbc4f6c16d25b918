"""Three outlier detection methods for payments with a misplaced decimal point. Outliers are flagged, never removed."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import null_as_false, safe_divide
from lossdev.operators.claims import latest_estimate
from lossdev.operators.ledger import is_estimate, is_payment
from lossdev.operators.ranking import order_statistics
from lossdev.operators.skew import KEY_HASH, Crowding, key_hash, skew_aware_join
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import CLAIM_KEY, GROUP_KEY

KEYING_ERROR = "decimal_point_error"
CLAIM_DAY_KEY = [*CLAIM_KEY, "transaction_date"]


def is_positive_payment() -> Column:
    """True for a staged payment with a positive amount, so that its logarithm is defined."""
    return is_payment() & (F.col("amount_numeric") > 0)


def select_raw_groups(headers: DataFrame) -> DataFrame:
    """Select each header's raw portfolio and rating group. A null rating group is treated as its own group."""
    return headers.select("claim_id", *GROUP_KEY)


def payment_baselines(staged: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of log payments per group.

    The standard deviation is null if all amounts are equal.

    Each claim is aggregated to its moments before the header join, so hot claims cause no skew. Claims with the
    same payment count have equal weight and are pooled first, leaving few rows per group for the weighted
    aggregation. Variances are always centred on a mean, as raw sums of squares would lose precision for nearly
    equal amounts.
    """
    amount = F.col("amount_numeric")
    payments = F.col("payments")
    mean = F.col("mean")
    moments = (
        F.count("*").alias("each"),
        F.avg(F.log(amount)).alias("mean"),
        F.var_pop(F.log(amount)).alias("variance"),
    )
    min_max = F.min(amount).alias("least"), F.max(amount).alias("most")
    claims = (
        staged.filter(is_positive_payment()).groupBy(*CLAIM_KEY).agg(*moments, *min_max)
    )
    pooled_stats = (
        claims.join(select_raw_groups(headers).dropDuplicates(CLAIM_KEY), CLAIM_KEY)
        .groupBy(*GROUP_KEY, "each")
        .agg(
            F.sum("each").alias("payments"),
            F.avg(mean).alias("mean"),
            (F.avg("variance") + F.var_pop(mean)).alias("variance"),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
    )
    window = Window.partitionBy(*GROUP_KEY)
    sum_of_squares = F.sum(
        payments * (F.col("variance") + (mean - F.col("log_mean")) ** 2)
    )
    stddev = F.when(
        F.min("least") < F.max("most"),
        F.sqrt(safe_divide(sum_of_squares, F.sum(payments) - 1)),
    )
    return (
        pooled_stats.withColumn(
            "log_mean",
            F.sum(payments * mean).over(window) / F.sum(payments).over(window),
        )
        .groupBy(*GROUP_KEY)
        .agg(F.max("log_mean").alias("log_mean"), stddev.alias("log_deviation"))
    )


def with_baselines(headers: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join each distinct claim to its group's baseline, so the much larger ledger only needs one join, by claim."""
    return Crowding.measure(headers, GROUP_KEY).join(
        headers.distinct(), baselines, "left", nulls_match=True
    )


def log_z() -> Column:
    return safe_divide(F.log("amount_numeric") - F.col("log_mean"), "log_deviation")


def is_outlier(z_score: Column, settings: Settings = DEFAULTS) -> Column:
    return null_as_false(F.abs(z_score) > settings.z_limit)


def score_payments(
    staged: DataFrame,
    claims: DataFrame,
    settings: Settings = DEFAULTS,
    claim_skew: Crowding | None = None,
) -> DataFrame:
    """Add ``log_z`` and ``is_outlier`` to the positive payments of known claims. ``claims`` must include baselines."""
    claim_skew = claim_skew or Crowding.measure(staged, CLAIM_KEY)
    scored = claim_skew.join(staged.filter(is_positive_payment()), claims).withColumn(
        "log_z", log_z()
    )
    return scored.withColumn("is_outlier", is_outlier(F.col("log_z"), settings))


def threshold_sweep(
    audited: DataFrame, limit_tenths: Sequence[int] = range(10, 51, 5)
) -> DataFrame:
    """Compute recall and precision per z-score threshold. Expects one scored row per audit with its ``issue_type``."""
    is_error = F.col("issue_type") == KEYING_ERROR

    def count_at_threshold(tenths: int) -> Column:
        is_flagged = F.abs("log_z") > tenths / 10
        return F.struct(
            F.lit(tenths).alias("limit_tenths"),
            F.count("*").alias("audited_count"),
            F.count_if(is_error).alias("true_count"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.count_if(is_flagged & is_error).alias("true_positives"),
        )

    return (
        audited.agg(F.array(*map(count_at_threshold, limit_tenths)).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn("recall", safe_divide("true_positives", "true_count"))
        .withColumn("precision", safe_divide("true_positives", "flagged_count"))
    )


def claim_medians(payments: DataFrame) -> DataFrame:
    """Compute each claim's payment count and exact median payment as a decimal. Safe for hot claims."""

    def middle_rank(offset: int) -> Callable[[Column], Column]:
        return lambda size: F.shiftright(size + offset, 1)

    stats = order_statistics(
        payments,
        CLAIM_KEY,
        "amount",
        {"lower": middle_rank(1), "upper": middle_rank(2)},
    )
    median = (F.col("lower") + F.col("upper")) * Decimal("0.5")
    return stats.select(
        "claim_id",
        F.col("group_size").alias("payment_count"),
        median.alias("claim_median"),
    )


def compare_to_claim_median(payments: DataFrame, factor: int = 5) -> DataFrame:
    """Flag payments that are at least ``factor`` times larger or smaller than their claim's median."""
    amount = F.col("amount")
    median = F.col("claim_median")
    return skew_aware_join(payments, claim_medians(payments), CLAIM_KEY).select(
        "transaction_id",
        "claim_id",
        amount,
        "payment_count",
        median.cast("double").alias("claim_median"),
        safe_divide(amount, median).alias("ratio"),
        ((amount >= median * factor) | (amount * factor <= median)).alias("is_suspect"),
    )


def aggregate_by_claim_day(valid: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per claim and transaction date, with its payments, latest estimate and prior estimate.

    Aggregating by day first limits each claim's window partition to one row per calendar day.
    """
    prior_days_window = (
        full_claim_window()
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        valid.filter(is_payment() | is_estimate())
        .groupBy(key_hash(CLAIM_KEY), *CLAIM_DAY_KEY)
        .agg(
            F.count_if(is_payment()).alias("day_payments"),
            F.sum(F.when(is_payment(), F.col("amount"))).alias("day_paid"),
            latest_estimate().dropFields("transaction_id").alias("day_estimate"),
            *aggregates,
        )
        .withColumn(
            "prior_estimate",
            F.last("day_estimate", ignorenulls=True).over(prior_days_window),
        )
    )


def full_claim_window() -> WindowSpec:
    """Return a window over all of a claim's rows in :func:`aggregate_by_claim_day`."""
    return Window.partitionBy(KEY_HASH, *CLAIM_KEY)


def with_prior_estimate(valid: DataFrame) -> DataFrame:
    """As-of join each payment to the date and amount of its claim's latest estimate before the payment date.

    Non-skewed claims use a forward fill, with each day's payments ordered before its estimates. Hot claims have too
    many rows for one window partition, so their payments are joined to daily aggregates instead.
    """
    claim_skew = Crowding.measure(valid, CLAIM_KEY)
    window = full_claim_window().orderBy(
        "transaction_date", is_estimate(), "transaction_id"
    )
    estimate = F.when(is_estimate(), F.struct("transaction_date", "amount"))
    prior_estimate = F.last(estimate, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    non_skewed_payments = (
        valid.filter(~claim_skew.is_crowded())
        .select("*", key_hash(CLAIM_KEY))
        .select(*valid.columns, prior_estimate.alias("prior_estimate"))
        .filter(is_payment())
    )
    if not claim_skew.lanes:
        return non_skewed_payments
    hot_rows = valid.filter(claim_skew.is_crowded())
    daily_estimates = aggregate_by_claim_day(hot_rows).select(
        *CLAIM_DAY_KEY, "prior_estimate"
    )
    return non_skewed_payments.unionByName(
        skew_aware_join(hot_rows.filter(is_payment()), daily_estimates, CLAIM_DAY_KEY)
    )


def compare_to_case_reserve(valid: DataFrame, factor: int = 3) -> DataFrame:
    """Flag payments that exceed ``factor`` times the latest case reserve before the payment date."""
    amount = F.col("amount")
    reserve = F.col("prior_estimate.amount")
    return with_prior_estimate(valid).select(
        "transaction_id",
        "claim_id",
        "transaction_date",
        amount,
        F.col("prior_estimate.transaction_date").alias("prior_reserve_date"),
        reserve.alias("prior_reserve"),
        F.when(reserve > 0, safe_divide(amount, reserve)).alias("ratio"),
        null_as_false(amount > reserve * factor).alias("is_suspect"),
    )
