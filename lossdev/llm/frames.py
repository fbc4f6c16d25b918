"""DataFrame utilities that keep tasks small: staging tables, skew-aware joins and global ordering."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossdev.session import get_shuffle_partitions
from lossdev.sources.files import Folder
from lossdev.sources.scratch import new_scratch_path

Stage = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STAGE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}
# monotonically_increasing_id() stores the row index in its low bits and the partition id in its high bits.
ROW_BITS = 33


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet and read them back. Shuffle cleanup is enabled because the table replaces those files."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**STAGE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize rows in shared storage, where they survive executor loss until the application ends."""
    folder = Folder(rows.sparkSession, new_scratch_path(rows.sparkSession, "stage"))
    staged_df = _materialize(rows, folder.path)
    folder.discard_on_exit()
    return staged_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like :func:`staged` whose tables are deleted when the context exits."""
    folder = Folder(spark, new_scratch_path(spark, "work"))
    try:
        yield lambda rows: _materialize(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.discard()


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_col: Column | str,
    weight: str = "count",
) -> DataFrame:
    """Left join to a lookup table with one row per key, whose ``weight`` column counts the ``rows`` with that key.

    A key is hot if it has more than a quarter of an average partition's rows. There are at most four such keys per
    partition, so they are broadcast, and their rows are salted with ``salt_col`` to spread them across the shuffle.
    """
    value_cols = [name for name in lookup_df.columns if name != key]
    row_count = rows.agg(F.count("*")).scalar()
    hot_df = lookup_df.filter(
        F.col(weight) * 4 * get_shuffle_partitions(rows.sparkSession) > row_count
    )
    salted_df = rows.join(
        F.broadcast(hot_df.select(key, F.struct(*value_cols).alias("hot"))), key, "left"
    )
    salted_df = salted_df.withColumn(
        "lane", F.when(F.col("hot").isNull(), 0).otherwise(F.xxhash64(salt_col))
    )
    # A literal zero would be constant-folded out of the join keys, removing the salt.
    cold_df = lookup_df.select(
        key,
        F.least(weight, F.lit(0)).alias("lane"),
        F.struct(*value_cols).alias("cold"),
    )
    values = F.coalesce("hot", "cold")
    return salted_df.join(cold_df, [key, "lane"], "left").select(
        *rows.columns, *[values[name].alias(name) for name in value_cols]
    )


def with_group_stats(
    rows: DataFrame, key: str, salt_col: Column | str, *aggs: Column, at_least: int = 1
) -> DataFrame:
    """Add each key's ``count`` and other aggregates to its rows, dropping keys with fewer than ``at_least`` rows."""
    stats_df = (
        rows.groupBy(key)
        .agg(F.count("*").alias("count"), *aggs)
        .filter(F.col("count") >= at_least)
    )
    return skew_aware_join(rows, stats_df, key, salt_col).filter(
        F.col("count").isNotNull()
    )


def bounded_sample(rows: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows, taking those with the lowest ``hash_col`` modulo 2**62."""
    sample_key = F.pmod(hash_col, F.lit(1 << 62))
    fraction = 2 * limit / max(rows.count(), 1)
    return (
        rows.filter(sample_key < fraction * (1 << 62)).orderBy(sample_key).limit(limit)
    )


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column | str], stage: Stage
) -> DataFrame:
    """Sort rows into numbered range partitions. The result is staged because the bounds are resampled on every run."""
    partitioned_df = rows.withColumn(
        "slice", F.spark_partition_id()
    ).repartitionByRange(*order_by, "slice")
    sorted_df = stage(
        partitioned_df.drop("slice")
        .sortWithinPartitions(*order_by)
        .withColumn("step", F.monotonically_increasing_id())
    )
    return sorted_df.withColumns(
        {
            "slice": F.shiftright("step", ROW_BITS),
            "step": F.col("step") % (1 << ROW_BITS),
        }
    )


def _with_partition_offsets(partitioned_df: DataFrame, **aggs: Column) -> DataFrame:
    """Add totals over all preceding partitions by broadcasting one row of offsets per shuffle partition."""
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals_df = partitioned_df.groupBy("slice").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    offsets_df = totals_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in aggs}
    )
    return partitioned_df.join(F.broadcast(offsets_df), "slice")


def number_rows(
    rows: DataFrame, order_by: Sequence[Column | str], stage: Stage = staged
) -> DataFrame:
    """Add ``number``, a zero-based global row number in the given order, without using a single partition."""
    partitioned_df = _with_partition_offsets(
        _range_partition(rows, order_by, stage), number=F.count("*")
    )
    return partitioned_df.select(
        *rows.columns, (F.col("number") + F.col("step")).alias("number")
    )


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    stage: Stage,
) -> DataFrame:
    """Add ``<column>_before`` for each of ``value_cols``: its sum over all preceding rows in the given order."""
    partitioned_df = _range_partition(rows, order_by, stage)
    partitioned_df = _with_partition_offsets(
        partitioned_df, **{f"{name}_before": F.sum(name) for name in value_cols}
    )
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(preceding_window))
        for name in value_cols
    }
    return partitioned_df.withColumns(totals).drop("slice", "step")
