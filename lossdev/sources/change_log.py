"""Log-structured tables that support incremental writes without a full rewrite.

Each change set is one numbered partition of a stored table, so it is committed atomically, and writing the same
change number again replaces it. Readers merge the partitions to get the current rows. Every eight partitions are
also compacted into one, and so on at each higher level. Read and write amplification therefore grow only
logarithmically with the length of the log.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossdev.operators.skew import restrict
from lossdev.sources.store import Store
from lossdev.sources.tables import create_empty_df

CHANGE_NO = "change_no"
COMPACTION_INTERVAL = 8


class ChangeLog:
    """An append-only table. Files are sorted by the first column to enable data skipping for lookups on it.

    Args:
        fold: Compaction function that drops or merges redundant rows across consecutive change sets.
        fold_every: Compaction interval. Use None for a log that is only read one change set at a time.
    """

    def __init__(
        self,
        store: Store,
        table: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] = lambda df: df,
        fold_every: int | None = COMPACTION_INTERVAL,
    ):
        self.store = store
        self.table = table
        self.fold = fold
        self.fold_every = fold_every
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, {CHANGE_NO} bigint"

    def record(self, change_no: int, df: DataFrame) -> None:
        self._write(_part_name(change_no), df.withColumn(CHANGE_NO, F.lit(change_no)))
        if (first := self._firsts(change_no)[0]) < change_no:
            paths = self._paths(first, change_no) + [
                self.store.part(self.table, _part_name(change_no))
            ]
            self._write(
                _part_name(change_no, first),
                self.fold(self._read(paths)).repartitionByRange(*self.columns),
            )

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the logged rows with their ``change_no``, optionally limited to changes preceding ``before``."""
        return self._read(
            self._paths(0, self.next_number() if before is None else before)
        )

    def change(self, change_no: int) -> DataFrame:
        """Return the rows of one change set, or an empty DataFrame if it does not exist."""
        path = self.store.part(self.table, _part_name(change_no))
        return self._read([path] if path else []).select(*self.columns)

    def next_number(self) -> int:
        return next(
            (
                int(part.split("-")[0]) + 1
                for part, _ in self.store.newest_parts(self.table)
            ),
            0,
        )

    def _firsts(self, last: int) -> list[int]:
        """Return the starting change numbers of the partitions that end at ``last``, in ascending order."""
        spans = [1]
        while self.fold_every and (last + 1) % (spans[0] * self.fold_every) == 0:
            spans.insert(0, spans[0] * self.fold_every)
        return [last + 1 - span for span in spans]

    def _paths(self, start: int, stop: int) -> list[str]:
        """Return paths of the fewest committed partitions covering ``[start, stop)``, without listing partitions."""
        paths = []
        while stop > start:
            for first in self._firsts(stop - 1):
                if first >= start and (
                    path := self.store.part(self.table, _part_name(stop - 1, first))
                ):
                    paths.append(path)
                    break
            stop = first
        return paths

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def _write(self, part: str, df: DataFrame) -> None:
        schema = StructType.fromDDL(self._schema)
        typed_df = df.select(
            [F.col(field.name).cast(field.dataType) for field in schema]
        )
        self.store.write(
            self.table, typed_df.sortWithinPartitions(self.columns[0]), part
        )


class KeyedTable(ChangeLog):
    """A table with upsert semantics: a new row replaces the one with the same key. Keys must not be null."""

    def __init__(
        self,
        store: Store,
        table: str,
        schema: str,
        key: Sequence[str],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(store, table, schema, self._newest_per_key, fold_every)
        self.key = list(key)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key with its ``change_no``, optionally filtered to the keys in ``among``."""
        df = self.rows(before)
        if among is not None:
            df = restrict(df, among, self.key[0])
            if len(self.key) > 1:
                df = df.join(among.select(*self.key), self.key, "left_semi")
        return self._newest_per_key(df)

    def current(self) -> DataFrame:
        return self.read().select(*self.columns)

    def accumulated(
        self,
        change_no: int,
        increments: DataFrame,
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> DataFrame:
        """Aggregate increments with each key's values before ``change_no``. ``merge`` overrides the default sum."""
        value_columns = [name for name in increments.columns if name not in self.key]
        previous_df = self.read(before=change_no, among=increments).select(
            *increments.columns
        )
        agg_exprs = [
            (merge or {}).get(name, F.sum)(name).alias(name) for name in value_columns
        ]
        return previous_df.unionByName(increments).groupBy(*self.key).agg(*agg_exprs)

    def _newest_per_key(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc(CHANGE_NO))
        )
        return (
            df.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
        )


def _part_name(last: int, first: int | None = None) -> str:
    return (
        f"{last:012d}" if first in (None, last) else f"{last:012d}-folded-from-{first}"
    )
