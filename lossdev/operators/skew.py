"""Joins and aggregations on skewed keys, where one value (a bulk claim or large portfolio) may hold a third of all rows.

Hot keys are detected by counting a sample, which reads only the key columns and collects at most ``LISTED_KEYS``
counts. They are then salted: their rows are spread over salt buckets according to their count, and the matching lookup
row is replicated to each bucket. The counts are estimates and affect only partitioning, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossdev.operators.relational import join_null_safe, union_all

# Maximum hot keys listed in a plan. If there are more, every unlisted key gets the bucket count of the largest of them.
LISTED_KEYS = 4096

# Maximum number of keys in a pushed-down IN filter, and in a broadcast join.
PUSHED_KEYS = 256
BROADCAST_KEYS = 1_000_000

# Number of rows probed to detect, without a shuffle, that there are too many keys for an IN filter.
PROBED_ROWS = 4096

# Maximum size of a broadcast key bitmap, and the size of each section, in 64-bit words.
BITMAP_WORDS = 1 << 20
SECTION_WORDS = 256

# Session config for the maximum number of rows of a single key per task.
TASK_ROWS_CONF_KEY = "spark.lossdev.taskRows"
DEFAULT_TASK_ROWS = 100_000

# Number of rows sampled per full task, and the sample count a key must exceed to be considered hot.
SAMPLED_ROWS_PER_TASK = 1000
MIN_SAMPLE_COUNT = 20

# For tables too small to fill the cluster, salt buckets are sized so that each core gets this many.
PARTITIONS_PER_CORE = 4

# A task that buffers its rows in memory may hold this multiple of the per-key row limit.
KEYS_PER_TASK = 5

KEY_HASH = "_key_hash"
LANE = "_lane"
MAY_MATCH = "_may_match"


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, str(DEFAULT_TASK_ROWS)))


def get_max_buffered_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should buffer in memory."""
    return KEYS_PER_TASK * get_rows_per_task(spark)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed so that none gets much more than :func:`get_max_buffered_rows` rows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_max_buffered_rows(spark)),
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash column to place before string keys wherever Spark sorts by them.

    Spark compares a prefix of the first sort key and reads full rows only on a tie, and our IDs share a common prefix.
    """
    return F.hash(*keys).alias(KEY_HASH)


@dataclass(frozen=True)
class Crowding:
    """Skew profile of a set of key columns: the hot keys and the number of salt buckets (lanes) each needs.

    Attributes:
        digests_by_lanes: The 64-bit hashes of the hot keys, grouped by salt bucket count.
        other_lanes: Salt bucket count for every unlisted key.
        lanes: Number of tasks to spread the hot-key rows over; zero if there are no hot keys.
    """

    keys: Sequence[str]
    digests_by_lanes: Mapping[int, Sequence[int]]
    other_lanes: int
    lanes: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Crowding":
        """Measure the skew of ``df`` on ``keys``. This executes its plan, so prefer passing a plain scan."""
        return cls.measure_each(df, keys)[0]

    @classmethod
    def measure_each(cls, df: DataFrame, *key_sets: Sequence[str]) -> list["Crowding"]:
        """Measure skew on several key sets, in a single pass unless their hot keys overflow ``LISTED_KEYS``."""
        spark = df.sparkSession
        samples_per_task = min(get_rows_per_task(spark), SAMPLED_ROWS_PER_TASK)
        min_count = min(samples_per_task, MIN_SAMPLE_COUNT)
        # Key set 0 is a constant, so its count is the total sample size.
        key_counts = (
            df.sample(samples_per_task / get_rows_per_task(spark), seed=0)
            .select(
                F.posexplode(F.array(F.lit(0), *map(_hash64, key_sets))).alias(
                    "key_set", "digest"
                )
            )
            .groupBy("key_set", "digest")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > min_count)
            .orderBy(F.desc("size"), "key_set", "digest")
            .take(LISTED_KEYS)
        )
        total = key_counts[0].size if key_counts else 0
        bucket_size = max(
            min_count,
            min(
                samples_per_task,
                total / (PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism),
            ),
        )

        def get_bucket_count(size: int) -> int:
            return 1 << (math.ceil(size / bucket_size) - 1).bit_length()

        default_buckets = (
            get_bucket_count(key_counts[-1].size)
            if len(key_counts) == LISTED_KEYS
            else 1
        )
        if default_buckets > 1 and len(key_sets) > 1:
            return [cls.measure(df, keys) for keys in key_sets]

        def build_profile(key_set: int, keys: Sequence[str]) -> "Crowding":
            hot_keys = [
                row
                for row in key_counts
                if row.key_set == key_set
                and get_bucket_count(row.size) > default_buckets
            ]
            hashes_by_bucket_count = defaultdict(list)
            for row in hot_keys:
                hashes_by_bucket_count[get_bucket_count(row.size)].append(row.digest)
            total_buckets = (
                sum(get_bucket_count(row.size) for row in hot_keys)
                if default_buckets == 1
                else get_bucket_count(total)
            )
            return cls(
                keys, dict(hashes_by_bucket_count), default_buckets, total_buckets
            )

        return [build_profile(*indexed_keys) for indexed_keys in enumerate(key_sets, 1)]

    @property
    def place(self) -> list[str]:
        """Partition columns used by :meth:`deal`. A grouping that includes them needs no further shuffle."""
        return [KEY_HASH, *self.keys, LANE] if self.lanes else [KEY_HASH, *self.keys]

    def is_crowded(self) -> Column:
        hot_hashes = [
            digest for digests in self.digests_by_lanes.values() for digest in digests
        ]
        return (
            _hash64(self.keys).isin(hot_hashes)
            if self.other_lanes == 1
            else F.lit(True)
        )

    def deal(self, df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Repartition by key and salt. Rows with the same key and ``salt_columns`` values share a partition."""
        return self._placed(df, F.xxhash64(*salt_columns)).repartition(*self.place)

    def gather(self, df: DataFrame, num_partitions: int) -> list[DataFrame]:
        """Return the non-skewed rows repartitioned by key, followed by any hot-key rows, which are not shuffled."""
        if not self.lanes:
            return [df.repartition(num_partitions, *self.keys)]
        return [
            df.filter(~self.is_crowded()).repartition(num_partitions, *self.keys),
            df.filter(self.is_crowded()),
        ]

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        extra_keys: Sequence[str] = (),
        nulls_match: bool = False,
        keep_place: bool = False,
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join on the measured keys, spreading each hot key across tasks.

        Rows already partitioned by :meth:`deal` use a sort-merge join, since a broadcast would not save them a shuffle.
        Otherwise the salt comes from the partition ID rather than a random value, so task retries are deterministic
        and duplicate rows are distributed like any others.

        Args:
            keep_place: Keep the :attr:`place` columns in the result, so that windows over them need no shuffle.
        """
        if KEY_HASH in df.columns:
            lookup = lookup.hint("merge")
        else:
            df = self._placed(df, F.spark_partition_id().cast("long"))
        # Equal values have the same hash only if their types match.
        typed_keys = {
            key: F.col(key).cast(df.schema[key].dataType) for key in self.keys
        }
        lookup = lookup.withColumns(typed_keys).select("*", key_hash(self.keys))
        if self.lanes:
            lookup = lookup.withColumn(
                LANE, F.explode(F.sequence(F.lit(0), self._lane_count() - 1))
            )
        join_keys = [*self.place, *extra_keys]
        joined = (
            join_null_safe(df, lookup, join_keys, how)
            if nulls_match
            else df.join(lookup, join_keys, how)
        )
        return joined if keep_place else joined.drop(KEY_HASH, LANE)

    def _placed(self, df: DataFrame, salt: Column) -> DataFrame:
        bucket_columns = (
            [F.pmod(salt, self._lane_count()).cast("int").alias(LANE)]
            if self.lanes
            else []
        )
        return df.select("*", key_hash(self.keys), *bucket_columns)

    def _lane_count(self) -> Column:
        count_expr = F.lit(self.other_lanes)
        for num_buckets, digests in self.digests_by_lanes.items():
            count_expr = F.when(
                _hash64(self.keys).isin(list(digests)), num_buckets
            ).otherwise(count_expr)
        return count_expr


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Measure the skew of ``df`` and join it to ``lookup``, salting hot keys. ``df`` should be cheap to read twice."""
    return Crowding.measure(df, keys).join(df, lookup, how, nulls_match=nulls_match)


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by keys that are nearly unique. ``df`` is read several times.

    Map-side aggregation saves little on such keys and makes each task buffer its whole input. Only hot keys are
    therefore pre-aggregated; the rest are shuffled first, with a partition count based on the number of rows.
    """
    parts = Crowding.measure(df, keys).gather(
        df, estimate_task_count(df.sparkSession, df.count())
    )
    return union_all(part.groupBy(*keys).agg(*aggregates) for part in parts)


def restrict(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in ``wanted``, at a cost that scales with the size of ``wanted``.

    A small key set is pushed down as an IN filter, which enables data skipping on a sorted table. A larger one is
    counted and broadcast. If it is too large to broadcast, the table is pre-filtered and only candidates are shuffled.
    """
    if (key_values := collect_keys_within_limit(wanted, key)) is not None:
        return table.filter(F.col(key).isin(key_values))
    distinct_keys = wanted.select(key).distinct()
    if wanted.agg(F.approx_count_distinct(key)).first()[0] <= BROADCAST_KEYS:
        return table.join(F.broadcast(distinct_keys), key, "left_semi")
    return Crowding.measure(table, [key]).join(
        filter_candidate_matches(table, wanted, [key]), distinct_keys, "left_semi"
    )


def narrow(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Pre-filter a table for a join without shuffling it. Unlike :func:`restrict`, unmatched rows may remain.

    The bitmap filter is skipped if the table has no more rows than ``wanted``. Both are counted, so pass plain scans.
    """
    if (key_values := collect_keys_within_limit(wanted, key)) is not None:
        return table.filter(F.col(key).isin(key_values))
    return (
        table
        if table.count() <= wanted.count()
        else filter_candidate_matches(table, wanted, [key])
    )


def collect_keys_within_limit(df: DataFrame, key: str) -> list | None:
    """Collect the distinct values of ``key``, or return None if there are too many for an IN filter."""
    rows = df.select(key).take(PROBED_ROWS)
    if len(rows) == PROBED_ROWS and len(set(rows)) <= PUSHED_KEYS:
        rows = df.select(key).distinct().take(PUSHED_KEYS + 1)
    values = list(dict.fromkeys(row[key] for row in rows))
    return values if len(values) <= PUSHED_KEYS else None


def flag_candidate_matches(
    table: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    section: Column | None = None,
) -> DataFrame:
    """Add ``MAY_MATCH``, true for every row whose keys occur in ``wanted`` (null-safe) and for some false positives.

    The keys are broadcast as a bounded bitmap (a single-hash Bloom filter), so more keys mean more false positives.

    Args:
        section: An integer derived from the keys, such as their day. Each value maps to its own range of the bitmap,
            so dense sections do not raise the false positive rate of sparse ones.
    """
    digest = _hash64(keys)
    offset = F.shiftright(digest, 6)
    if section is not None:
        offset = F.zeroifnull(section).cast("long") * SECTION_WORDS + F.pmod(
            offset, F.lit(SECTION_WORDS)
        )
    word_index = F.pmod(offset, F.lit(BITMAP_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    typed_keys = wanted.select(
        [F.col(key).cast(table.schema[key].dataType) for key in keys]
    )
    bitmap = typed_keys.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_mask"))
    joined = table.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    return joined.select(
        *table.columns,
        (F.zeroifnull("_mask").bitwiseAND(bit_mask) != 0).alias(MAY_MATCH),
    )


def filter_candidate_matches(
    table: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    section: Column | None = None,
) -> DataFrame:
    """Return the rows flagged by :func:`flag_candidate_matches`."""
    return (
        flag_candidate_matches(table, wanted, keys, section)
        .filter(MAY_MATCH)
        .drop(MAY_MATCH)
    )


def _hash64(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)
