"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lossdev.sources.files import Folder

# Ids and raw amounts are mostly digits, which Snappy compresses poorly. Zstandard does well even at its fastest level.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lossdev-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed once and survives executor loss.

    Unlike a checkpoint, the Parquet copy supports column pruning and provides size statistics for downstream steps.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    Folder(spark, path).discard_on_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy like :func:`materialise`, and delete it when the ``with`` block exits."""
    folder = Folder(spark, new_scratch_path(spark, "stage"))
    try:
        rows.write.options(**PARQUET_OPTIONS).parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.discard()
