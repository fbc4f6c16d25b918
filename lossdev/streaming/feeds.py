"""Streaming file sources and helpers for running queries on them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lossdev.operators.ledger import DEDUP_KEY
from lossdev.operators.relational import union_all
from lossdev.operators.skew import collect_keys_within_limit, filter_candidate_matches
from lossdev.schemas import SCHEMAS
from lossdev.session import configure
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.sources.tables import create_empty_df

# Late data is always accepted, so streaming state is never evicted and must be stored on disk.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Feed:
    """A streaming Parquet source and its ingestion settings. Each table is read from ``<folder>/<table>/``.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Trigger interval, such as ``"1 minute"``. If unset, the query processes the available files and
            stops.
        state_partitions: Number of state store partitions, fixed when a query first starts. Defaults to the
            session's number of shuffle partitions.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.folder}/{table}")

    def start(
        self, writer: DataStreamWriter, store: Store, name: str
    ) -> StreamingQuery:
        """Start a query, or resume it from its checkpoint, which is stored alongside its output tables."""
        spark = configure(store.spark, STATE_DEFAULTS)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{store.folder.path}/checkpoints/{name}"
        ).trigger(**trigger)
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, self.state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    def start_batches(
        self, stream_df: DataFrame, store: Store, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its id to ``handler``. A batch id may be replayed.

        The batch is materialised once and read back in the store's session, where its size is known and AQE,
        which stateful streams disable, can split skewed partitions for hot claims in downstream joins.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_copy(store.spark, batch_df) as materialised_df:
                handler(materialised_df, batch_id)

        return self.start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            store,
            name,
        )

    def start_scans(
        self, stream_df: DataFrame, store: Store, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Like :meth:`start_batches` for simple projections, but rescan files on each use instead of materialising."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A union inherits the session of its first DataFrame, so it is planned with the store's settings.
            handler(
                create_empty_df(store.spark, batch_df.schema.toDDL()).union(batch_df),
                batch_id,
            )

        return self.start(
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
            store,
            name,
        )


@contextmanager
def with_earlier_copies(
    batch_df: DataFrame, prior_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield a staged batch unioned with all ``prior_df`` rows that match on the dedup key, plus a few false positives.

    Prior rows are filtered without being shuffled, per transaction date, since a batch usually has few rows for
    older dates. If the batch contains few claims, only the rows for those claims are read.
    """
    if (claim_ids := collect_keys_within_limit(batch_df, "claim_id")) is not None:
        prior_df = prior_df.filter(
            F.col("claim_id").isin(claim_ids) | F.col("claim_id").isNull()
        )
    with temporary_copy(
        batch_df.sparkSession,
        filter_candidate_matches(
            prior_df, batch_df, DEDUP_KEY, F.unix_date("transaction_date")
        ),
    ) as candidates_df:
        yield union_all([batch_df, candidates_df])
