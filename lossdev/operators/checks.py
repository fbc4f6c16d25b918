"""Reusable data quality checks for any table.

A row-level check is a boolean column that is true for failing rows, so all of a table's row-level checks share one
scan. Nulls fail only :func:`is_missing`. A table-level check returns the failing rows or keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.functions.arithmetic import Operand, as_column, null_as_false
from lossdev.operators.relational import explode_rows

Bound = int | float | Decimal | None


class RowCountCheck(NamedTuple):
    """A check that the number of rows matching a condition is within optional inclusive bounds."""

    check_name: str
    target: str
    counted: Column
    min_rows: int | None = None
    max_rows: int | None = None


def is_missing(column: str) -> Column:
    return F.col(column).isNull()


def is_not_in_set(column: str, accepted_values: Iterable[str | int]) -> Column:
    return null_as_false(~F.col(column).isin(*accepted_values))


def is_out_of_range(
    column: str, low: Bound = None, high: Bound = None, above: Bound = None
) -> Column:
    """Flag values that are less than ``low``, greater than ``high``, or not strictly greater than ``above``."""
    value = F.col(column)
    return null_as_false(
        (value < F.lit(low)) | (value > F.lit(high)) | (value <= F.lit(above))
    )


def violates_pattern(column: str, pattern: str) -> Column:
    return null_as_false(~F.col(column).rlike(pattern))


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that occur more than once, with their ``row_count``. Keys that are entirely null are ignored."""
    key_counts = (
        df.dropna(how="all", subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphan_keys(df: DataFrame, foreign_key: str, parents: DataFrame) -> DataFrame:
    """Return non-null foreign keys that are missing from ``parents``, with their ``row_count``.

    Aggregating before the join mitigates skew.
    """
    key_counts = (
        df.filter(F.col(foreign_key).isNotNull())
        .groupBy(foreign_key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parents.select(foreign_key), foreign_key, "left_anti")


def find_decreasing_rows(
    df: DataFrame, column: str, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return rows where ``column`` is less than in the previous row. Assumes small window partitions."""
    previous_value = F.lag(column).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )
    return (
        df.withColumn("_fell", F.col(column) < previous_value)
        .filter("_fell")
        .drop("_fell")
    )


def count_failures_by_key(
    df: DataFrame, key: Column, row_checks: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Count failing rows per check and record key, and compute any ``extra_aggs`` over the same groups."""
    failed_checks = F.array(
        *[F.when(is_violation, name) for name, is_violation in row_checks.items()]
    )
    has_violation = F.greatest(F.lit(False), *row_checks.values())
    return (
        df.filter(has_violation)
        .withColumn("check_name", F.explode(failed_checks))
        .dropna(subset=["check_name"])
        .groupBy("check_name", key.alias("record_key"))
        .agg(F.count("*").alias("row_count"), *extra_aggs)
    )


def count_failures(
    df: DataFrame, row_checks: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Return one row per (test name, target) with the number of failing rows. All checks share one scan."""
    counts = df.agg(
        F.array(
            *[F.count_if(is_violation) for is_violation in row_checks.values()]
        ).alias("counts")
    )
    results = [
        {"test_name": name, "target": target, "failures": F.col("counts")[index]}
        for index, (name, target) in enumerate(row_checks)
    ]
    return counts.select(explode_rows(*results))


def check_row_counts(df: DataFrame, *checks: RowCountCheck) -> DataFrame:
    """Return one row per check with its count and ``passed`` flag, even for an empty table. Uses a single scan."""
    counts = F.array(*[F.count_if(check.counted) for check in checks]).alias("counts")
    results = [
        {
            "check_name": check.check_name,
            "target": check.target,
            "table_rows": F.col("all_rows"),
            "counted_rows": F.col("counts")[index],
            "min_rows": F.lit(check.min_rows).cast("long"),
            "max_rows": F.lit(check.max_rows).cast("long"),
        }
        for index, check in enumerate(checks)
    ]
    is_out_of_bounds = null_as_false(
        ~F.col("counted_rows").between(F.col("min_rows"), F.col("max_rows"))
    )
    return (
        df.agg(F.count("*").alias("all_rows"), counts)
        .select(explode_rows(*results))
        .withColumn("passed", ~is_out_of_bounds)
    )


def summarise_violations(
    violations: DataFrame, test_name: str, target: str, weight: Operand = 1
) -> DataFrame:
    """Return one row with a table-level check's total failures, counting each input row as ``weight`` failures."""
    failures = F.coalesce(F.sum(as_column(weight)), F.lit(0))
    return violations.agg(
        F.lit(test_name).alias("test_name"),
        F.lit(target).alias("target"),
        failures.alias("failures"),
    )
