"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The library salts hot keys itself. Adaptive query execution (AQE) handles the remaining skew and broadcasts a join
# side only after measuring its size. Concurrent file writers avoid the sort in partitioned writes. The window group
# limit applies top-N filters in each task before the shuffle, for any N.
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.optimizer.windowGroupLimitThreshold": str(2**31 - 1),
}

# Options that can only be set at session startup. The last two reduce planning time: one disables PySpark's call site
# capture for column operations, the other sizes the codegen cache to hold the code for a whole period close.
STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def configure(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicitly set values."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("lossdev")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
