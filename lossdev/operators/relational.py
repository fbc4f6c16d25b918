"""Relational DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RowValues = Mapping[str, object]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def explode_rows(*rows: RowValues) -> Column:
    """Return a generator column that expands each input row into one row per mapping. Plain values become literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def create_literal_df(spark: SparkSession, *rows: RowValues) -> DataFrame:
    """Create a small DataFrame of literal rows in the JVM, to avoid starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(*rows))


def aggregate_by_grain(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at several grains in one pass. The ``grain`` column labels each row; rolled-up keys are null."""
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    label = F.lit(None).cast("string")
    for name, grain in grains.items():
        grouping_mask = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        label = F.when(F.grouping_id() == grouping_mask, name).otherwise(label)
    return df.groupingSets([list(grain) for grain in grains.values()], *keys).agg(
        label.alias("grain"), *measures
    )
