"""Tests that bound shuffle volume, output size and rows per task for the expensive steps."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from lossdev import Store, schemas
from lossdev.jobs import drills, landing, retention
from lossdev.models import keying_errors
from lossdev.operators import bootstrap, skew, slices
from lossdev.sources.layout import LANDING
from lossdev.sources.scratch import materialise
from lossdev.streaming import cleaning, monitoring, positions
from lossdev.streaming.landing import compute_daily_control_totals
from lossdev.streaming.matching import HeaderMatchState
from tests.builders import estimate, header, make_headers_df, payment
from tests.support import (
    as_dicts,
    assert_same_rows,
    column_by_key,
    count_shuffled_rows,
    collect_task_metrics,
)
from tests.test_streaming import TRANSACTIONS_TABLE, Inbox


def make_developed_claims(session):
    """Build 400 claims with paid amounts by development age: 200 in one cohort and 200 in single-claim cohorts."""
    claim_number = F.col("claim_id").cast("long")
    paid_cols = {
        f"paid_{age}": (claim_number * age).cast("double") for age in range(12, 73, 12)
    }
    return make_headers_df(session, 400).withColumns(
        {"portfolio_id": F.least(claim_number, F.lit(200)), **paid_cols}
    )


def test_bootstrap_replicates_are_summed_without_being_shuffled(
    spark, cramped, tmp_path
):
    cohorts_df = bootstrap.resample_cohorts(make_developed_claims(spark), 10, 1)
    assert count_shuffled_rows(spark, tmp_path / "log", cohorts_df.collect) <= 400
    assert_same_rows(
        bootstrap.resample_cohorts(make_developed_claims(cramped), 10, 1), cohorts_df
    )


def payments(ids, claims=10, transaction_date="2025-02-01"):
    return [
        payment(f"T{n}", str(n % claims), transaction_date, str(n + 1)) for n in ids
    ]


def count_second_batch_shuffled_rows(store, work_dir, start):
    """Count the rows shuffled for a second batch of 3,000 payments to 300 claims, 100 of them duplicated from the first."""
    inbox = Inbox(work_dir / "inbox")
    claims_df = materialise(make_headers_df(store.spark, 300, "2025-01-01"))
    run_stream = partial(inbox.play, start=partial(start, store, claims=claims_df))
    run_stream([{TRANSACTIONS_TABLE: payments(range(3000), 300)}])
    return count_shuffled_rows(
        store.spark,
        work_dir / "log",
        partial(run_stream, [{TRANSACTIONS_TABLE: payments(range(2900, 5900), 300)}]),
    )


def test_cleaning_shuffles_batch_once(store, tmp_path):
    assert (
        count_second_batch_shuffled_rows(store, tmp_path, cleaning.start_cleaning)
        < 2 * 3000
    )
    assert cleaning.valid_transactions(store).count() == 5900
    assert cleaning.quarantined_transactions(store).count() == 100


def test_positions_shuffle_batch_once(store, tmp_path):
    assert (
        count_second_batch_shuffled_rows(
            store, tmp_path, positions.start_claim_positions
        )
        < 2.5 * 3000
    )
    paid_by_claim = column_by_key(
        positions.claim_positions(store).current(), "cumulative_paid", "claim_id"
    )
    assert paid_by_claim == {
        str(claim_id): sum(range(claim_id + 1, 5901, 300)) for claim_id in range(300)
    }


def test_gzipped_extract_round_trips_at_under_a_third_of_uncompressed_size(
    store, make_book, tmp_path
):
    book = make_book(
        claims_transactions=[
            *payments(range(2000)),
            payment("odd", "0", None, ' "1",\r\n2\\ é'),
        ]
    )
    for name, gzip in (("plain", False), ("packed", True)):
        landing.export_csv(
            store.spark, book.table, schemas.EXTRACT_SCHEMAS, f"{tmp_path}/{name}", gzip
        )
    size_bytes = {
        name: sum(file.stat().st_size for file in tmp_path.glob(f"{name}/*/part*"))
        for name in ("plain", "packed")
    }
    assert 3 * size_bytes["packed"] < size_bytes["plain"]
    landing.land_extract(store, f"{tmp_path}/packed")
    assert_same_rows(
        store.area(LANDING).read(TRANSACTIONS_TABLE), book.table(TRANSACTIONS_TABLE)
    )


@pytest.mark.parametrize("cut_down", [skew.restrict, skew.narrow])
def test_key_filter_avoids_full_table_shuffle_above_broadcast_limit(
    spark, monkeypatch, tmp_path, cut_down
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 50)
    matched_rows = []
    assert (
        count_shuffled_rows(
            spark,
            tmp_path / "log",
            lambda: matched_rows.extend(cut_down(df, keys_df, "id").collect()),
        )
        < 2000
    )
    assert sorted(matched_rows) == keys_df.collect()


def test_payment_signals_shuffle_once_and_are_unaffected_by_skew(
    spark, cramped, make_book, tmp_path
):
    rows = [
        builder(
            f"{builder.__name__}{n}",
            str(n % 2),
            f"2024-{1 + n % 11:02}-{1 + n % num_days:02}",
            str(10 + n),
        )
        for builder, num_days in ((payment, 7), (estimate, 5))
        for n in range(200)
    ]
    valid_df = materialise(
        make_book(
            claims_header=[header("0"), header("1")], claims_transactions=rows
        ).valid
    )
    signals_df = keying_errors.compute_payment_signals(valid_df)
    assert count_shuffled_rows(spark, tmp_path / "log", signals_df.collect) == len(rows)
    assert_same_rows(
        keying_errors.compute_payment_signals(
            cramped.createDataFrame(valid_df.toArrow())
        ),
        signals_df,
    )


def test_triangle_shuffles_batch_once(store, tmp_path):
    assert (
        count_second_batch_shuffled_rows(store, tmp_path, positions.start_paid_triangle)
        < 2 * 3000
    )
    cells_df = positions.triangle_cells(store).current()
    assert column_by_key(cells_df, "cumulative_paid", "dev_age_months") == {
        12: sum(range(1, 5901))
    }


@pytest.fixture(scope="module")
def busy_book(make_book):
    """Ten claims with 300 payments each."""
    return make_book(
        claims_header=[header(str(n)) for n in range(10)],
        claims_transactions=payments(range(3000)),
    )


def test_corrupted_extract_is_stored_compressed(busy_book, tmp_path):
    drills.inject_defects(busy_book, str(tmp_path))
    assert (
        0
        < sum(
            file.stat().st_size
            for file in tmp_path.glob(f"extract/{TRANSACTIONS_TABLE}.csv/part*")
        )
        < 20 * 3000
    )


def test_payment_slice_counts_distinct_claims_without_shuffle_per_grain(
    spark, tmp_path
):
    claims_df = make_headers_df(spark, 500)
    payment_dates = F.explode(
        F.lit(["2022-01-05", "2022-02-05", "2023-04-05", "2024-07-05"]).cast(
            "array<date>"
        )
    )
    payments_df = claims_df.select(
        "claim_id",
        payment_dates.alias("transaction_date"),
        F.lit(Decimal("1.00")).alias("amount"),
    )
    slice_df = slices.payment_slice(payments_df, claims_df, ["rating_group"])
    rows = []
    assert (
        count_shuffled_rows(
            spark, tmp_path / "log", lambda: rows.extend(slice_df.collect())
        )
        < 2.5 * 2000
    )
    assert [row.claims_paid for row in rows] == [500] * (4 + 3 + 3 + 1)
    filtered_totals = (
        slices.payment_slice(payments_df, claims_df, [], "month_no > 1")
        .filter("grain = 'all'")
        .first()
    )
    assert (
        filtered_totals.claims_paid,
        filtered_totals.payment_count,
        filtered_totals.paid,
    ) == (500, 1500, 1500)


def test_matching_extracts_keys_without_shuffling_batch(store, tmp_path):
    inbox = Inbox(tmp_path / "inbox")
    job = HeaderMatchState(store)
    tables = {
        "claims_header": as_dicts(make_headers_df(store.spark, 299)),
        TRANSACTIONS_TABLE: payments(range(3000), 300),
    }
    assert (
        count_shuffled_rows(
            store.spark, tmp_path / "log", partial(inbox.play, [tables], job.start)
        )
        < 1.5 * 3000
    )
    orphans = column_by_key(
        job.outcomes(input_has_ended=True), "outcome", "transaction_id"
    )
    assert orphans == {f"T{n}": "orphan" for n in range(299, 3000, 300)}


def max_rows_per_task(session, log_dir, action):
    """Return the maximum number of shuffle records read or written by any task that sorts or aggregates."""
    tasks = [
        task
        for task in collect_task_metrics(session, log_dir, action)
        if task["Peak Execution Memory"]
    ]
    records_read = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    ]
    return max(
        records_read
        + [task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks]
    )


@pytest.fixture(scope="module")
def long_ledger(spark):
    """100,000 transactions plus 20,000 duplicates of the last in one partition, with a limit of 25,000 rows per task."""
    session = spark.newSession()
    session.conf.set(skew.TASK_ROWS_CONF_KEY, "5000")
    columns = {
        name: F.lit(value)
        for name, value in payment("", "C", "2025-02-01", "10").items()
    }
    columns["transaction_id"] = F.least("id", F.lit(99_999)).cast("string")
    return session.range(120_000, numPartitions=1).withColumns(columns).drop("id")


def test_daily_control_totals_distribute_ids_across_tasks(long_ledger, tmp_path):
    daily_totals_df = compute_daily_control_totals(materialise(long_ledger))
    rows = []
    assert (
        max_rows_per_task(
            daily_totals_df.sparkSession,
            tmp_path / "log",
            lambda: rows.extend(daily_totals_df.collect()),
        )
        < 30_000
    )
    assert [row[1:] for row in rows] == [(120_000, 100_000, 240_000)]


def test_corrupt_book_writes_ledger_once(spark, busy_book, tmp_path):
    tasks = collect_task_metrics(
        spark, tmp_path / "log", partial(drills.corrupt_book, busy_book)
    )
    assert (
        3000
        < sum(task["Output Metrics"]["Records Written"] for task in tasks)
        < 1.1 * 3000
    )


def test_monitoring_extracts_keys_without_shuffling_batch(store, tmp_path):
    start = partial(
        monitoring.start_quality_monitor,
        store,
        claims=materialise(make_headers_df(store.spark, 2990)),
    )
    run_stream = partial(
        Inbox(tmp_path / "inbox").play,
        [{TRANSACTIONS_TABLE: payments(range(3000), 3000)}],
        start,
    )
    assert count_shuffled_rows(store.spark, tmp_path / "log", run_stream) < 3000
    (weekly_counts,) = monitoring.weekly_quality(store).current().collect()
    assert (weekly_counts.row_count, weekly_counts.orphan_rows) == (3000, 10)


def test_monitoring_stores_only_weekly_counts(store, tmp_path):
    start = partial(
        monitoring.start_quality_monitor,
        store,
        claims=materialise(make_headers_df(store.spark, 2990)),
    )
    rows = [*payments(range(3000), 3000), payment("text", "0", "2025-02-01", "n/a")]
    rows.append(payment("nil", "0", None, "0", received_at=rows[0]["received_at"]))
    run_stream = partial(
        Inbox(tmp_path / "inbox").play, [{TRANSACTIONS_TABLE: rows}], start
    )
    tasks = collect_task_metrics(store.spark, tmp_path / "log", run_stream)
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) < 10
    (weekly_counts,) = monitoring.weekly_quality(store).current().collect()
    assert weekly_counts[1:7] == (3002, 10, 1, 1, 1, 12)


def test_purge_does_not_shuffle_recent_rows(cramped, make_book, tmp_path):
    old_payments = [
        payment("gone", "old", "2020-02-01", "1"),
        payment("spared", "0", "2020-02-01", "1"),
    ]
    book = make_book(
        claims_header=[
            header(claim_id, closed="2020-03-01") for claim_id in ("old", "0")
        ],
        claims_transactions=[
            *old_payments,
            payment("undated", "0", None, "1"),
            *payments(range(1000), 1),
        ],
    )
    store = Store(cramped, f"{tmp_path}/store")
    store.area(LANDING).write_all(
        {table: book.table(table) for table in ("claims_header", TRANSACTIONS_TABLE)}
    )
    assert (
        count_shuffled_rows(
            cramped, tmp_path / "log", partial(retention.purge_expired, store)
        )
        < 100
    )
    assert_same_rows(
        store.area(LANDING).read(TRANSACTIONS_TABLE),
        book.table(TRANSACTIONS_TABLE).filter("claim_id = '0'"),
    )


def test_profiling_distributes_column_values_across_tasks(
    long_ledger, make_book, tmp_path
):
    store = Store(long_ledger.sparkSession, f"{tmp_path}/store")
    empty_book = make_book()
    store.area(LANDING).write_all(
        {table: empty_book.table(table) for table in schemas.EXTRACT_SCHEMAS}
        | {TRANSACTIONS_TABLE: long_ledger}
    )
    profile_df = landing.profile_landing_tables(store)
    rows = []
    assert (
        max_rows_per_task(
            store.spark, tmp_path / "log", lambda: rows.extend(profile_df.collect())
        )
        < 30_000
    )
    column_stats = {
        row.column_name: row[2:] for row in rows if row.table_name == TRANSACTIONS_TABLE
    }
    assert column_stats["transaction_id"] == (120_000, 0, 100_000, 588_890)
    assert column_stats["amount"] == (120_000, 0, 1, 240_000)
