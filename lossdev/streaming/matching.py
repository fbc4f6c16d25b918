"""Buffer ledger rows that arrive before their claim's header.

A stream-stream join would keep all of a bulk claim's rows under one state key, and would drop rows that fall
behind its watermark. Instead, only the few unmatched rows are buffered in a table, and outcomes are determined by
comparing received timestamps. They therefore do not depend on micro-batch boundaries or on which stream is ahead.
Only headers must arrive in received order: their latest timestamp is the watermark that times out pending rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossdev.functions.arithmetic import null_as_false
from lossdev.operators.relational import union_all
from lossdev.operators.skew import skew_aware_join, narrow
from lossdev.session import run_concurrently
from lossdev.sources.change_log import ChangeLog
from lossdev.sources.scratch import temporary_copy
from lossdev.sources.store import Store
from lossdev.streaming.feeds import Feed
from lossdev.vocabulary import CLAIM_KEY

MATCH_TIMEOUT = timedelta(days=30)

TRANSACTION_COLUMNS = ["transaction_id", "claim_id", "received_at"]
TRANSACTION_SCHEMA = "transaction_id string, claim_id string, received_at timestamp"
HEADER_COLUMNS = ["claim_id", "portfolio_id", "header_received_at"]
HEADER_SCHEMA = "claim_id string, portfolio_id bigint, header_received_at timestamp"
OUTCOME_SCHEMA = f"{TRANSACTION_SCHEMA}, outcome string, portfolio_id bigint, header_received_at timestamp"


class HeaderMatchState:
    """State tables for header matching: seen headers, outcomes, and the watermark and pending rows after each batch."""

    def __init__(self, store: Store, timeout: timedelta = MATCH_TIMEOUT):
        self.store = store
        self.patience_micros = timeout // timedelta(microseconds=1)
        self.headers = ChangeLog(
            store,
            "seen_headers",
            HEADER_SCHEMA,
            fold=lambda df: df.dropDuplicates(CLAIM_KEY),
        )
        self.waiting = ChangeLog(
            store, "waiting_rows", TRANSACTION_SCHEMA, fold_every=None
        )
        self.clock = ChangeLog(
            store, "header_clock", "header_received_at timestamp", fold_every=None
        )
        self.decided = ChangeLog(store, "match_outcomes", OUTCOME_SCHEMA)

    def start(self, feed: Feed) -> StreamingQuery:
        spark = self.store.spark
        headers_df = feed.read(spark, "claims_header").withColumnRenamed(
            "received_at", "header_received_at"
        )
        stream_df = union_all(
            [
                feed.read(spark, "claims_transactions").select(*TRANSACTION_COLUMNS),
                headers_df.select(*HEADER_COLUMNS),
            ]
        )
        return feed.start_batches(stream_df, self.store, "header_match", self._handle)

    def outcomes(self, input_has_ended: bool = False) -> DataFrame:
        """Return one row per transaction received before its header. At end of input, pending rows are orphans."""
        resolved_df = self.decided.rows().select(*self.decided.columns)
        if not input_has_ended:
            return resolved_df
        pending_df = self.waiting.change(self.waiting.next_number() - 1).join(
            resolved_df, "transaction_id", "left_anti"
        )
        return union_all(
            [
                resolved_df,
                pending_df.select(
                    *TRANSACTION_COLUMNS, F.lit("orphan").alias("outcome")
                ),
            ]
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        is_header = F.col("header_received_at").isNotNull()
        self.headers.record(batch_id, batch_df.filter(is_header))
        header_times_df = batch_df.select("header_received_at").union(
            self.clock.change(batch_id - 1)
        )
        self.clock.record(
            batch_id,
            header_times_df.agg(
                F.max("header_received_at").alias("header_received_at")
            ),
        )
        header_time = F.unix_micros("header_received_at")
        watermark = self.clock.change(batch_id).select(header_time).first()[0]

        transaction_time = F.unix_micros("received_at")
        deadline = transaction_time + self.patience_micros
        outcome = F.when(header_time <= deadline, "matched").when(
            F.lit(watermark).cast("long") > deadline, "orphan"
        )
        is_matched = F.col("outcome") == "matched"
        pending_df = union_all(
            [
                batch_df.filter(~is_header).select(*TRANSACTION_COLUMNS),
                self.waiting.change(batch_id - 1),
            ]
        )
        headers_df = narrow(
            self.headers.rows(before=batch_id + 1), pending_df, "claim_id"
        ).select(*HEADER_COLUMNS)
        resolved_df = narrow(
            self.decided.rows(before=batch_id), pending_df, "transaction_id"
        )
        early_arrivals_df = (
            skew_aware_join(pending_df, headers_df.distinct(), CLAIM_KEY, "left")
            .filter(~null_as_false(header_time <= transaction_time))
            .distinct()
            .join(resolved_df, "transaction_id", "left_anti")
            .withColumn("outcome", outcome)
            .withColumns(
                {
                    name: F.when(is_matched, F.col(name))
                    for name in ("portfolio_id", "header_received_at")
                }
            )
        )
        with temporary_copy(self.store.spark, early_arrivals_df) as outcomes_df:
            is_resolved = F.col("outcome").isNotNull()
            outputs = [
                (self.decided, outcomes_df.filter(is_resolved)),
                (self.waiting, outcomes_df.filter(~is_resolved)),
            ]
            run_concurrently(
                self.store.spark,
                [partial(table.record, batch_id, df) for table, df in outputs],
            )
