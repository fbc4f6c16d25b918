"""Ingest raw ledger files into the landing table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.functions.dates import utc_date
from lossdev.operators.skew import aggregate_high_cardinality
from lossdev.schemas import EXTRACT_SCHEMAS
from lossdev.sources.csv_files import add_load_metadata
from lossdev.sources.store import Store
from lossdev.sources.tables import create_empty_df
from lossdev.streaming.feeds import Feed

TABLE = "landed_transactions"
SCHEMA = f"{EXTRACT_SCHEMAS['claims_transactions']}, _source_file string, _loaded_at timestamp"


def start_landing(store: Store, feed: Feed) -> StreamingQuery:
    """Append raw rows with load metadata. The file sink's commit log guarantees exactly-once writes."""
    stream_df = add_load_metadata(feed.read(store.spark, "claims_transactions"))
    return feed.start(
        stream_df.writeStream.format("parquet").option(
            "path", (store.folder / TABLE).path
        ),
        store,
        TABLE,
    )


def read_landed_transactions(store: Store) -> DataFrame:
    folder = store.folder / TABLE
    return (
        store.spark.read.schema(SCHEMA).parquet(folder.path)
        if folder.exists()
        else create_empty_df(store.spark, SCHEMA)
    )


def compute_daily_control_totals(landed_df: DataFrame) -> DataFrame:
    """Compute control totals for each UTC received date."""
    received_date = utc_date(F.col("received_at")).alias("received_date")
    projected_df = landed_df.select(
        received_date, "transaction_id", F.length("amount").alias("chars")
    )
    agg_exprs = F.count("*").alias("copies"), F.sum("chars").alias("chars")
    per_transaction_df = aggregate_high_cardinality(
        projected_df, ["received_date", "transaction_id"], *agg_exprs
    )
    return per_transaction_df.groupBy("received_date").agg(
        F.sum("copies").alias("row_count"),
        F.count("transaction_id").alias("transaction_count"),
        F.coalesce(F.sum("chars"), F.lit(0)).alias("amount_chars"),
    )
