"""Skewed keys must be spread across tasks without changing any result, and the ledger must be shuffled only once."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lossdev import Book
from lossdev.operators import ledger, skew
from lossdev.operators.ranking import with_row_number, order_statistics
from lossdev.operators.skew import (
    TASK_ROWS_CONF_KEY,
    Crowding,
    skew_aware_join,
    restrict,
)
from lossdev.plans.statements import load_statement
from tests.support import assert_same_rows, data_folder, run_duckdb_query

TRANSACTION_COUNT = 300_000


def make_skewed_df(session, num_rows=900):
    """Build a DataFrame with many duplicates, where a third of the rows share one key and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 150).cast("string")
    )
    return session.range(num_rows, numPartitions=8).select(
        key.alias("key"), (row_id * row_id % 37).alias("value")
    )


@pytest.fixture(scope="module")
def lopsided_ledger(spark):
    """A skewed ledger: a third of the rows belong to one claim, and another third duplicate one entry on a second."""
    row_id = F.col("id")
    transactions_df = spark.range(TRANSACTION_COUNT, numPartitions=8).select(
        row_id.cast("string").alias("transaction_id"),
        F.when(row_id % 3 == 0, "bulk")
        .when(row_id % 3 == 1, "copied")
        .otherwise(row_id.cast("string"))
        .alias("claim_id"),
        F.lit(date(2024, 1, 1)).alias("transaction_date"),
        F.lit("Payment").alias("transaction_type"),
        F.when(row_id % 3 == 1, "1").otherwise(row_id.cast("string")).alias("amount"),
    )
    return ledger.parse_amounts(transactions_df)


def test_only_skewed_keys_are_salted(cramped):
    df = make_skewed_df(cramped)
    skew_profile = Crowding.measure(df, ["key"])
    assert {row.key for row in df.filter(skew_profile.is_crowded()).collect()} == {
        "hot",
        None,
    }
    assert skew_profile.lanes >= 450 / 20


@pytest.mark.parametrize("listed_keys", [skew.LISTED_KEYS, 3])
def test_salt_bucket_size_is_bounded_at_fifty_thousand_tasks(
    cramped, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "LISTED_KEYS", listed_keys)
    rows_per_task = int(cramped.conf.get(TASK_ROWS_CONF_KEY))
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id < 1000, -2 - row_id % 8)
        .otherwise(row_id)
    )
    df = cramped.range(50_000 * rows_per_task).withColumn("key", key)
    skew_profile = Crowding.measure(df, ["key"])
    bucket_counts_df = (
        skew_profile.deal(df, ["id"]).groupBy(*skew_profile.place).count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] <= 2 * rows_per_task
    assert (
        skew_profile.join(df, df.select("key").filter("key < 2000").distinct()).count()
        == 333_334 + 1333
    )


def test_transaction_flags_match_sql_when_skewed_keys_exceed_list_limit(
    cramped, odd_folder, monkeypatch
):
    monkeypatch.setattr(skew, "LISTED_KEYS", 2)
    book = Book.open(cramped, odd_folder)
    assert book.hot_spots.claims.other_lanes > book.hot_spots.entries.other_lanes > 1
    expected = run_duckdb_query(load_statement("flag_transactions"), odd_folder)
    assert_same_rows(book.flagged.select(expected.column_names), expected)


@pytest.mark.parametrize("wanted", [0, 3, 30, 90])
def test_restrict_matches_semi_join_for_filter_broadcast_and_shuffle(
    cramped, monkeypatch, wanted
):
    monkeypatch.setattr(skew, "PUSHED_KEYS", 5)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 50)
    df = make_skewed_df(cramped)
    keys_df = cramped.range(2 * wanted).select(
        F.floor(F.col("id") / 2).cast("string").alias("key")
    )
    assert_same_rows(restrict(df, keys_df, "key"), df.join(keys_df, "key", "left_semi"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cramped, how):
    df = make_skewed_df(cramped)
    lookup_df = (
        df.filter("value = 0")
        .select("key", F.length("key").alias("letters"))
        .distinct()
    )
    assert_same_rows(
        skew_aware_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_matches_int_and_bigint_keys(cramped):
    df = cramped.range(300).select((F.col("id") % 3).alias("key"))
    assert (
        skew_aware_join(
            df, df.select(F.col("key").cast("int")).distinct(), ["key"]
        ).count()
        == 300
    )


def test_row_number_on_skewed_group_matches_window_function(cramped):
    df = make_skewed_df(cramped)
    window = Window.partitionBy("key")
    expected_cols = {
        "position": F.row_number().over(window.orderBy("value")),
        "group_size": F.count("*").over(window),
    }
    assert_same_rows(
        with_row_number(df, ["key"], ["value"], "position"),
        df.withColumns(expected_cols),
    )


def test_order_statistics_are_exact_in_groups_of_any_size(cramped):
    df = make_skewed_df(cramped)
    actual_df = order_statistics(
        df, ["key"], "value", {"middle": lambda n: F.ceil(n / 2), "top": lambda n: n}
    )
    sorted_groups = (
        df.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    )
    expected = [
        (key, len(values), values[(len(values) - 1) // 2], values[-1])
        for key, values in sorted_groups
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_skewed_claim_and_duplicates_are_spread_across_salt_buckets(lopsided_ledger):
    hot_spots = ledger.HotSpots.measure(lopsided_ledger)
    ranked_df = ledger.with_dedup_rank(lopsided_ledger, hot_spots)
    buckets_df = ranked_df.groupBy(*hot_spots.claims.place).agg(
        F.count("*").alias("rows"), F.sum("dedup_rank").alias("ranks")
    )
    max_bucket_size, total_rows, rank_sum = buckets_df.agg(
        F.max("rows"), F.sum("rows"), F.sum("ranks")
    ).first()
    duplicate_count = TRANSACTION_COUNT // 3
    assert max_bucket_size < TRANSACTION_COUNT / 20
    assert (total_rows, rank_sum) == (
        TRANSACTION_COUNT,
        2 * duplicate_count + duplicate_count * (duplicate_count + 1) // 2,
    )


@pytest.mark.parametrize("stage", ["flagged", "valid", "payments"])
def test_cleaning_shuffles_ledger_once(spark, capsys, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    book = Book.open(session, data_folder("sf0.01"))
    assert book.hot_spots.claims.lanes
    getattr(book.using(claims=book.table("claims_header")), stage).explain()
    ledger_plan, header_plan, _ = capsys.readouterr().out.split("FileScan")
    assert (ledger_plan.count("Exchange"), header_plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    ("stage", "scans"), [("claims", 1), ("claim_fact", 2), ("priced", 3)]
)
def test_headers_are_not_rescanned_for_each_use(spark, capsys, stage, scans):
    df = getattr(Book.open(spark, data_folder("sf0.001")), stage)
    df.collect()
    df.explain()
    plan_lines = capsys.readouterr().out.split("== Initial Plan ==")[0].splitlines()
    assert (
        sum(
            "FileScan parquet [claim_id" in line and "accident_year" in line
            for line in plan_lines
        )
        == scans
    )


def test_triangle_pushes_down_payment_filter_and_prunes_columns(spark, capsys):
    Book.open(spark, data_folder("sf0.001")).triangle.explain("formatted")
    (scan,) = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "claims_transactions" in node
    ]
    assert "EqualTo(transaction_type,Payment)" in scan
    assert "transaction_id" not in scan and "received_at" not in scan
