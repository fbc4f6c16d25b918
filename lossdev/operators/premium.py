"""Align and clean premium and rate history, and restate premium at the latest year's rate level.

Each (portfolio, rating group) series has one row per accident year, so window partitions are small.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import Operand, as_column, null_as_false, safe_divide
from lossdev.settings import DEFAULTS, Settings
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY


def cohort_key() -> Column:
    """Return the string key that identifies a premium or rate row in logs."""
    return F.concat_ws("-", "portfolio_id", "accident_year", "rating_group")


def align_premium_rates(premium_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return one row per cohort in either table, partitioned by group so the repair step avoids a second shuffle."""
    return (
        premium_df.unionByName(rates_df, allowMissingColumns=True)
        .repartition(*GROUP_KEY)
        .groupBy(*COHORT_KEY)
        .agg(
            F.max("earned_premium_000").alias("earned_premium_000"),
            F.max("rate_change").alias("rate_change"),
        )
    )


def repair_premium_rates(
    aligned_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing premium with the mean of the adjacent rows, and treat out-of-range rates as percentages.

    Both corrections are flagged, and the values remain exact decimals. A missing premium stays null if it is at
    either end of a series or next to another missing value.
    """
    series_window = Window.partitionBy(*GROUP_KEY).orderBy("accident_year")
    premium = F.col("earned_premium_000")
    rate = F.col("rate_change")
    interpolated_premium = (
        F.lag(premium).over(series_window) + F.lead(premium).over(series_window)
    ) * Decimal("0.5")
    is_percentage = null_as_false(
        ~rate.between(-settings.rate_band, settings.rate_band)
    )
    return aligned_df.select(
        *COHORT_KEY,
        F.coalesce(premium, interpolated_premium).alias("earned_premium_000"),
        premium.isNull().alias("earned_premium_was_missing"),
        F.when(is_percentage, rate * Decimal("0.01"))
        .otherwise(rate)
        .alias("rate_change"),
        is_percentage.alias("rate_change_was_corrected"),
    )


def with_rate_index(repaired_df: DataFrame) -> DataFrame:
    """Build the premium mart: repaired values plus the cumulative rate index, which skips null rates."""
    running_window = Window.partitionBy(*GROUP_KEY).orderBy("accident_year")
    df = repaired_df.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("earned_premium_000", "rate_change")
        }
    )
    return df.withColumn(
        "cumulative_rate_index",
        F.product(1 + F.col("rate_change")).over(running_window),
    )


def on_level_premium(
    premium_rates_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort's premium in pounds, both as earned and restated at the latest year's rate level."""
    index = F.col("cumulative_rate_index")
    latest_index = F.max(
        F.when(F.col("accident_year") == settings.latest_year, index)
    ).over(Window.partitionBy(*GROUP_KEY))
    return premium_rates_df.select(
        *COHORT_KEY,
        (F.col("earned_premium_000") * settings.premium_unit).alias("earned_premium"),
        safe_divide(latest_index, index).alias("on_level_factor"),
    ).withColumn("on_level_premium", F.col("earned_premium") * F.col("on_level_factor"))


def trend_factor(loss_trend: Operand, settings: Settings = DEFAULTS) -> Column:
    """Return the factor that trends claim costs from a row's accident year to the latest year."""
    return F.pow(
        1 + as_column(loss_trend),
        settings.latest_year - F.col("accident_year").cast("double"),
    )
