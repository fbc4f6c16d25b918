"""A deterministic shuffle into shards, in which every row's position can be computed without a lookup.

Rows are numbered in id order. A Feistel network permutes the row numbers, and cycle walking keeps them within the row
count (Black and Rogaway, 2002). The shuffled positions are then assigned to the shards round-robin.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import pack_row, unpack_row
from lossdev.llm.frames import number_rows
from lossdev.llm.words import mix64

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers from 0 to ``size`` - 1."""

    size: int
    seed: int

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._round_keys())

    def number_at(self, positions: np.ndarray) -> np.ndarray:
        """Invert :meth:`position_of`. Slot ``s`` of shard ``k`` out of ``n`` is position ``s * n + k``."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.array([self.seed % (1 << 64)], np.uint64))
            + np.arange(1, ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Encrypt each value until it is back in range. The network's domain is at most four times ``size``."""
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers below {self.size} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mix64(right + key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Shard sizes differ by at most one row; slots are contiguous from 0.

    The result depends on the rows and the seed, not on the partitioning. Null ids sort last, and ties are broken by a
    row hash. Duplicate rows each get their own slot, regardless of their text. Empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = [F.col("row.doc_id").asc_nulls_last(), "tie"]
    numbered = number_rows(
        pack_row(docs).withColumn("tie", F.xxhash64(F.col("row").cast("string"))),
        sort_keys,
    )
    permutation = Permutation(numbered.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.position_of(row_numbers.to_numpy()))

    return unpack_row(
        numbered.withColumn("position", permute("number")),
        row_number=F.col("number"),
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.call_function("div", F.col("position"), F.lit(n_shards)),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Reading a shard's files in name order preserves slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
