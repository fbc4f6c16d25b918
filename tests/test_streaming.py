"""Streaming jobs must converge to the batch query results, regardless of arrival order or where a job fails."""

import math
import re
import statistics
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lossdev import Store, schemas
from lossdev.operators import ledger
from lossdev.plans.statements import load_statement
from lossdev.sources.scratch import materialise
from lossdev.streaming import cleaning, landing, monitoring, positions
from lossdev.streaming.feeds import Feed
from lossdev.streaming.matching import HeaderMatchState
from tests.builders import (
    make_arrow_table,
    estimate,
    header,
    make_headers_df,
    utc_timestamp,
    payment,
)
from tests.odd_book import make_edge_case_tables
from tests.support import (
    as_dicts,
    assert_same_rows,
    column_by_key,
    count_shuffled_rows,
    run_duckdb_query,
    stopped_at,
)

TRANSACTIONS_TABLE = "claims_transactions"


class Inbox:
    """A streaming source directory that tests write input files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.feed = Feed(str(folder), state_partitions=2)

    def deliver(self, tables: Mapping[str, Sequence[dict]]) -> None:
        for table, rows in tables.items():
            table_dir = self.folder / table
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(schemas.SCHEMAS[table], rows),
                table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
            )

    def play(
        self, batches: Sequence[Mapping], start: Callable, stop_at: str | None = None
    ) -> None:
        """Write each batch and run the job. On the second, fail it just after it writes ``stop_at``, then restart it."""
        for batch_index, tables in enumerate(batches):
            self.deliver(tables)
            if stop_at and batch_index == 1:
                with stopped_at(
                    stop_at, after_writing=True, raising=StreamingQueryException
                ):
                    start(self.feed).awaitTermination()
            start(self.feed).awaitTermination()


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture(scope="module")
def jumbled():
    rows = make_edge_case_tables()[TRANSACTIONS_TABLE]
    Random(2).shuffle(rows)
    return [{TRANSACTIONS_TABLE: rows[offset::3]} for offset in range(3)]


@pytest.fixture(scope="module")
def claims(odd_book):
    return materialise(odd_book.claims)


def test_landing_ingests_each_row_exactly_once(store, inbox, jumbled, odd_book):
    inbox.play([*jumbled, {}], partial(landing.start_landing, store))
    audit_cols = ["_source_file", "_loaded_at"]
    assert_same_rows(
        landing.read_landed_transactions(store)
        .dropna(subset=audit_cols)
        .drop(*audit_cols),
        odd_book.table(TRANSACTIONS_TABLE),
    )
    daily_totals_df = landing.compute_daily_control_totals(
        landing.read_landed_transactions(store)
    )
    expected_counts = Counter(
        row["received_at"].date() for row in make_edge_case_tables()[TRANSACTIONS_TABLE]
    )
    assert (
        column_by_key(daily_totals_df, "row_count", "received_date") == expected_counts
    )


def test_cleaning_deduplicates_across_batches_without_losing_rows(
    store, inbox, jumbled, claims, odd_folder
):
    def count_by(rows, *columns):
        return Counter(tuple(row[name] for name in columns) for row in as_dicts(rows))

    inbox.play(
        jumbled,
        partial(cleaning.start_cleaning, store, claims=claims),
        stop_at="valid_transactions",
    )
    valid = as_dicts(cleaning.valid_transactions(store))
    quarantined = as_dicts(cleaning.quarantined_transactions(store))
    flagged = as_dicts(
        run_duckdb_query(load_statement("flag_transactions"), odd_folder)
    )
    expected_quarantined = run_duckdb_query(
        load_statement("quarantine_transactions"), odd_folder
    )
    assert count_by(valid, *ledger.DEDUP_KEY) == count_by(
        [row for row in flagged if row["is_valid"]], *ledger.DEDUP_KEY
    )
    assert count_by(quarantined, *ledger.DEDUP_KEY, "rules_triggered") == count_by(
        expected_quarantined, *ledger.DEDUP_KEY, "rules_triggered"
    )
    assert count_by(valid + quarantined, "transaction_id") == count_by(
        flagged, "transaction_id"
    )


def test_final_positions_match_claim_mart(store, inbox, jumbled, claims, odd_folder):
    inbox.play(
        jumbled,
        partial(positions.start_claim_positions, store, claims=claims),
        stop_at="claim_positions",
    )
    active_claim_ids = {
        row["claim_id"]
        for row in as_dicts(
            run_duckdb_query(load_statement("transaction_fact"), odd_folder)
        )
    }
    columns = [
        "claim_id",
        "portfolio_id",
        "cumulative_paid",
        "payment_count",
        "latest_case_reserve",
    ]
    mart_rows = as_dicts(
        run_duckdb_query(load_statement("claim_fact"), odd_folder).select(columns)
    )
    positions_df = positions.claim_positions(store).current().select(*columns)
    assert_same_rows(
        positions_df, [row for row in mart_rows if row["claim_id"] in active_claim_ids]
    )


def test_late_duplicate_with_lower_id_changes_latest_case_reserve(
    store, inbox, make_book
):
    claims_df = materialise(make_book(claims_header=[header("C")]).claims)
    first_batch = [
        estimate("T5", "C", "2024-01-01", "50"),
        estimate("T7", "C", "2024-01-01", "70"),
    ]
    late_batch = [
        estimate("T1", "C", "2024-01-01", "70"),
        estimate("T9", "C", "2023-01-01", "90"),
    ]
    for rows, expected_reserve in ((first_batch, 70), (late_batch, 50)):
        inbox.play(
            [{TRANSACTIONS_TABLE: rows}],
            partial(positions.start_claim_positions, store, claims=claims_df),
        )
        assert column_by_key(
            positions.claim_positions(store).current(),
            "latest_case_reserve",
            "claim_id",
        ) == {"C": expected_reserve}


def test_incremental_triangle_matches_full_rebuild(
    store, inbox, jumbled, claims, odd_folder
):
    inbox.play(
        jumbled,
        partial(positions.start_paid_triangle, store, claims=claims),
        stop_at="triangle_cells",
    )
    cells_df = positions.triangle_cells(store).current()
    assert_same_rows(
        cells_df.drop("late_paid"),
        run_duckdb_query(load_statement("paid_triangle"), odd_folder),
    )


def test_late_paid_uses_earliest_received_at_among_duplicates(store, inbox, make_book):
    claims_df = materialise(
        make_book(claims_header=[header("C", "2023-01-01", "2023-01-01")]).claims
    )
    received_at_by_id = {"T1": "2025-02-01", "T2": "2024-12-31 23:59:59"}
    batches = [
        {
            TRANSACTIONS_TABLE: [
                payment(txn_id, "C", "2023-05-01", "10", received_at=utc_timestamp(ts))
            ]
        }
        for txn_id, ts in received_at_by_id.items()
    ]
    inbox.play(batches, partial(positions.start_paid_triangle, store, claims=claims_df))
    assert column_by_key(
        positions.triangle_cells(store).current(), "late_paid", "dev_age_months"
    ) == {12: 10, 24: 0, 36: 0}


@pytest.mark.parametrize("step_back", [0, 1])
@pytest.mark.parametrize(
    ("start", "table", "paid"),
    [
        (cleaning.start_cleaning, cleaning.valid_table, "amount"),
        (positions.start_claim_positions, positions.claim_positions, "cumulative_paid"),
        (positions.start_paid_triangle, positions.triangle_cells, "cumulative_paid"),
    ],
)
def test_deduplicates_when_batch_timestamp_does_not_increase(
    store, inbox, start, table, paid, step_back
):
    start = partial(start, store, claims=make_headers_df(store.spark, 1, "2025-01-01"))
    inbox.play(
        [{TRANSACTIONS_TABLE: [payment("T1", "0", "2025-02-01", "10.00")]}], start
    )
    with stopped_at(table(store).table, raising=StreamingQueryException):
        inbox.play(
            [{TRANSACTIONS_TABLE: [payment("T2", "0", "2025-02-01", "10.00")]}], start
        )
    (offsets_dir,) = Path(store.folder.path).glob("checkpoints/*/offsets")
    timestamp_pattern = re.compile(r'(?<="batchTimestampMs":)\d+')
    stale_timestamp_ms = (
        int(timestamp_pattern.search((offsets_dir / "0").read_text())[0]) - step_back
    )
    (offsets_dir / "1").write_text(
        timestamp_pattern.sub(str(stale_timestamp_ms), (offsets_dir / "1").read_text())
    )
    (offsets_dir / ".1.crc").unlink()
    inbox.play([{}], start)
    result_df = table(store).rows() if paid == "amount" else table(store).current()
    assert table(store).next_number() == 2
    assert [row[paid] for row in result_df.collect()] == [10]


@pytest.mark.parametrize(
    "job", ["valid", "positions", "triangle", "quality", "alerts", "match"]
)
def test_small_batch_shuffle_volume_does_not_scale_with_claim_count(
    cramped, tmp_path, job
):
    def measure_shuffle_volume(num_claims: int) -> int:
        store = Store(cramped, f"{tmp_path}/store{num_claims}")
        inbox = Inbox(tmp_path / f"inbox{num_claims}")
        claims_df = materialise(make_headers_df(cramped, num_claims))
        history = [
            payment(f"T{n}", str(n), "2024-01-01", str(5 + n % 2))
            for n in range(num_claims)
        ]
        history += [
            estimate(f"E{n}", str(n), "2024-01-01", "9") for n in range(num_claims)
        ]
        baseline_df = cramped.createDataFrame(
            make_arrow_table(schemas.SCHEMAS[TRANSACTIONS_TABLE], history)
        )
        start = {
            "valid": lambda feed: cleaning.start_cleaning(store, feed, claims_df),
            "positions": lambda feed: positions.start_claim_positions(
                store, feed, claims_df
            ),
            "triangle": lambda feed: positions.start_paid_triangle(
                store, feed, claims_df
            ),
            "quality": lambda feed: monitoring.start_quality_monitor(
                store, feed, claims_df
            ),
            "alerts": lambda feed: monitoring.start_payment_alerts(
                store, feed, claims_df, baseline_df, utc_timestamp("2025-01-01")
            ),
            "match": HeaderMatchState(store).start,
        }[job]
        inbox.play(
            [{"claims_header": as_dicts(claims_df), TRANSACTIONS_TABLE: history}], start
        )
        batch = [payment(f"N{n}", str(17 * n), "2025-06-01", "70") for n in range(10)]
        return count_shuffled_rows(
            cramped,
            tmp_path / f"log{num_claims}",
            partial(inbox.play, [{TRANSACTIONS_TABLE: batch}], start),
        )

    assert 0 < measure_shuffle_volume(5000) <= 1.2 * measure_shuffle_volume(500) < 500


def test_weekly_counts_are_independent_of_batching(
    store, inbox, jumbled, claims, odd_folder
):
    inbox.play(
        jumbled,
        partial(monitoring.start_quality_monitor, store, claims=claims),
        stop_at="weekly_quality",
    )
    received_date_by_id = {
        row["transaction_id"]: row["received_at"].date()
        for row in make_edge_case_tables()[TRANSACTIONS_TABLE]
    }
    expected = defaultdict(lambda: [0] * 7)
    for row in as_dicts(
        run_duckdb_query(load_statement("flag_transactions"), odd_folder)
    ):
        received, flags = received_date_by_id[row["transaction_id"]], [
            row[flag] for flag in ledger.ENTRY_FLAGS
        ]
        week, delay = received - timedelta(received.weekday()), received - (
            row["transaction_date"] or received
        )
        expected[week] = [
            sum(pair)
            for pair in zip(expected[week], [1, *flags, any(flags), delay.days > 30])
        ]
    assert {
        week: counts
        for week, *counts in monitoring.weekly_quality(store).current().collect()
    } == expected


def test_outlier_payment_alerts_once_against_fixed_baseline(
    store, inbox, jumbled, odd_book, odd_folder
):
    since = utc_timestamp("2025-01-01")
    headers_df = odd_book.table("claims_header")
    ledger_df = odd_book.table(TRANSACTIONS_TABLE)
    start = partial(
        monitoring.start_payment_alerts,
        store,
        headers=headers_df,
        earlier_ledger=ledger_df,
        since=since,
    )
    all_transactions = make_edge_case_tables()[TRANSACTIONS_TABLE]
    inbox.play(
        [*jumbled[:2], {TRANSACTIONS_TABLE: all_transactions}],
        start,
        stop_at="payment_alerts",
    )
    new_ids = {
        row["transaction_id"] for row in all_transactions if row["received_at"] >= since
    }
    log_amounts_by_group = defaultdict(list)
    expected = {}
    scored = as_dicts(
        run_duckdb_query(load_statement("payment_log_zscore"), odd_folder)
    )
    for row in sorted(scored, key=lambda row: row["transaction_id"] in new_ids):
        baseline = log_amounts_by_group[row["portfolio_id"], row["rating_group"]]
        log_amount = math.log(row["amount_numeric"])
        if row["transaction_id"] not in new_ids:
            baseline.append(log_amount)
        elif (
            len(set(baseline)) > 1
            and abs(
                z_score := (log_amount - statistics.mean(baseline))
                / statistics.stdev(baseline)
            )
            > 4
        ):
            expected[row["transaction_id"]] = z_score
    assert expected
    assert column_by_key(
        monitoring.payment_alerts(store), "log_z", "transaction_id"
    ) == pytest.approx(expected)


def test_transaction_matches_header_received_within_thirty_days(store, inbox):
    base_time = utc_timestamp("2024-01-01")
    header_delays = {
        "at_once": timedelta(0),
        "in_time": timedelta(30),
        "too_late": timedelta(30, seconds=1),
    }
    headers = [
        header(claim_id, received_at=base_time + delay)
        for claim_id, delay in header_delays.items()
    ]
    rows = [
        payment(claim_id, claim_id, "2024-01-01", "1", received_at=base_time)
        for claim_id in [*header_delays, "never"]
    ]
    pending_row = payment(
        "last", "unknown", "2024-01-01", "1", received_at=base_time + timedelta(29)
    )
    batches = [
        {"claims_header": [header_row], TRANSACTIONS_TABLE: batch}
        for header_row, batch in zip(headers, [rows * 2, [], [*rows, pending_row]])
    ]
    job = HeaderMatchState(store)
    inbox.play(batches, job.start, stop_at="match_outcomes")
    expected_outcomes = {"in_time": "matched", "too_late": "orphan", "never": "orphan"}
    assert (
        column_by_key(job.outcomes(), "outcome", "transaction_id") == expected_outcomes
    )
    portfolio_ids = column_by_key(
        job.outcomes(input_has_ended=True), "portfolio_id", "transaction_id"
    )
    assert portfolio_ids == {
        "in_time": 1,
        "too_late": None,
        "never": None,
        "last": None,
    }
