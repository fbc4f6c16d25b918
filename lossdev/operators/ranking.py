"""Exact per-group ranks and quantiles for skewed data.

A window function sorts each group in a single task. That is the cheapest plan for typical groups, but it does not
scale to a hot key, such as a bulk claim with a third of the ledger's rows. Hot-key rows are therefore
range-partitioned, numbered within each partition and then offset.

The input is read more than once: pass a table scan or a materialised DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossdev.operators.relational import join_null_safe, union_all
from lossdev.operators.skew import KEY_HASH, Crowding, key_hash
from lossdev.sources.scratch import materialise


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group of ``keys``, and ``group_size``.

    Null keys are treated as equal. Rows that tie on ``order_by`` should be identical; they get consecutive numbers.
    """
    return union_all(_split_and_number_rows(df, keys, order_by, output_col)).drop(
        KEY_HASH
    )


def number_hot_key_rows(
    df: DataFrame, skew: Crowding, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Return only the hot-key rows, numbered as in :func:`with_row_number`."""
    keys = skew.keys
    window = Window.partitionBy(*skew.keys)
    # Range boundaries are sampled, so materialise the partitions before two downstream steps read them. The source
    # partition ID is a tiebreaker, which allows identical rows to be split across partitions.
    ranged_df = materialise(
        df.filter(skew.is_crowded())
        .withColumn("_source", F.spark_partition_id())
        .repartitionByRange(skew.lanes, *keys, *order_by, "_source")
        .sortWithinPartitions(*keys, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_serial")
        )
    )
    preceding_count = F.sum("_rows").over(window.orderBy("_slice")) - F.col("_rows")
    offsets_df = materialise(
        ranged_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_serial").alias("_first_serial"))
        .withColumns(
            {
                "_offset": preceding_count - F.col("_first_serial"),
                "group_size": F.sum("_rows").over(window),
            }
        )
    )
    position = F.col("_serial") + F.col("_offset") + 1
    return join_null_safe(ranged_df, offsets_df, [*keys, "_slice"]).select(
        *df.columns, position.alias(output_col), "group_size"
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return one row per group with its ``group_size`` and the values at the given positions in sort order.

    ``positions`` maps each output column name to a function that takes the group size and returns a 1-based position.
    """
    agg_exprs = [
        F.max(
            F.when(
                F.col("_position") == position_fn(F.col("group_size")), F.col(value_col)
            )
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    parts = _split_and_number_rows(
        df.select(*keys, value_col), keys, [value_col], "_position"
    )
    return union_all(
        part.groupBy(KEY_HASH, *keys, "group_size").agg(*agg_exprs) for part in parts
    ).drop(KEY_HASH)


def _split_and_number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> list[DataFrame]:
    """Number non-skewed rows with a window function and hot-key rows, if any, with range partitioning."""
    skew = Crowding.measure(df, keys)
    hashed_df = df.select("*", key_hash(keys))
    window = Window.partitionBy(KEY_HASH, *keys).orderBy(*order_by)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        output_col: F.row_number().over(window).cast("long"),
        "group_size": F.count("*").over(full_window),
    }
    regular_df = hashed_df.filter(~skew.is_crowded()).withColumns(rank_cols)
    return (
        [regular_df, number_hot_key_rows(hashed_df, skew, order_by, output_col)]
        if skew.lanes
        else [regular_df]
    )
