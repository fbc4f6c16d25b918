"""Analysis of reserve movements between consecutive year-ends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import strict_sum
from lossdev.functions.money import sum_money
from lossdev.vocabulary import BASE, COHORT_KEY, GROUP_KEY


def roll_forward(opening_df: DataFrame, closing_df: DataFrame, year: int) -> DataFrame:
    """Reconcile the opening reserve to the closing reserve for each group and method.

    Opening reserve + current year cost + prior year development - paid = closing reserve.

    A cohort missing from one side counts as zero on that side. An unprojected cohort makes the affected sums null.

    Args:
        opening_df: The projected cohorts at the end of the year before ``year``.
        closing_df: The projected cohorts at the end of ``year``.
    """

    def select_base_scenario(projected_df: DataFrame, side: str) -> DataFrame:
        amounts = F.struct("paid_to_date", "ultimate", "reserve").alias(side)
        return projected_df.filter(F.col("scenario") == BASE).select(
            *COHORT_KEY, "method", amounts
        )

    def get_amount(side: str, field: str) -> Column:
        return F.when(F.col(side).isNull(), 0).otherwise(F.col(side)[field])

    def get_movement(field: str) -> Column:
        return get_amount("closing", field) - get_amount("opening", field)

    def sum_where(condition: Column, amount: Column) -> Column:
        return strict_sum(F.when(condition, amount).otherwise(0.0))

    return (
        select_base_scenario(opening_df, "opening")
        .join(
            select_base_scenario(closing_df, "closing"), [*COHORT_KEY, "method"], "full"
        )
        .groupBy(*GROUP_KEY, "method")
        .agg(
            strict_sum(get_amount("opening", "reserve")).alias("opening_reserve"),
            sum_where(
                F.col("accident_year") == year, get_amount("closing", "ultimate")
            ).alias("current_year_cost"),
            sum_where(F.col("accident_year") < year, get_movement("ultimate")).alias(
                "prior_year_development"
            ),
            sum_money(get_movement("paid_to_date")).alias("paid_movement"),
            strict_sum(get_amount("closing", "reserve")).alias("closing_reserve"),
        )
    )
