"""Tests for the batch jobs, including recovery from interrupted runs."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lossdev import Book, Store, cli, schemas
from lossdev.functions.arithmetic import strict_sum
from lossdev.jobs import close, dashboard, landing, merge, retention, runs
from lossdev.plans.statements import load_statement
from lossdev.sources.layout import (
    ASSUMPTIONS,
    LANDING,
    QUALITY,
    REPORT,
    label_source,
    store_source,
)
from lossdev.sources.scratch import materialise
from tests.builders import (
    make_arrow_table,
    assumptions,
    global_parameter_rows,
    header,
    make_headers_df,
    utc_timestamp,
    payment,
    handler_row,
    write_tables,
)
from tests.support import (
    as_dicts,
    assert_same_rows,
    column_by_key,
    index_by_key,
    count_shuffled_rows,
    run_duckdb_query,
    stopped_at,
)

FIXED_TIMESTAMP = utc_timestamp("2026-02-03 04:05:06")
CLAIM_TABLES = ("claims_header", "claims_transactions")


@pytest.fixture(scope="module")
def csv_folder(spark, odd_book, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    landing.export_csv(
        spark,
        odd_book.table,
        [*schemas.EXTRACT_SCHEMAS, *schemas.ASSUMPTION_SCHEMAS],
        folder,
    )
    landing.export_answer_key(spark, odd_book.table, folder)
    return folder


@pytest.fixture(scope="module")
def closed(spark, csv_folder, tmp_path_factory):
    """Interrupt a year-end close just before run registration, rerun it, and return the store and totals."""
    store = Store(spark, str(tmp_path_factory.mktemp("closed")))
    with stopped_at(runs.REGISTRY_TABLE):
        close.year_end_close(store, csv_folder, date(2025, 12, 31), "final")
    assert store_source(store)(runs.REGISTRY_TABLE).isEmpty()
    return store, as_dicts(
        close.year_end_close(store, csv_folder, date(2025, 12, 31), "final")
    )


def test_restarted_close_stores_one_unpromoted_run_with_correct_totals(
    closed, odd_folder
):
    store, totals = closed
    assert_same_rows(
        totals, run_duckdb_query(load_statement("portfolio_reserves"), odd_folder)
    )
    (run,) = runs.get_registry_with_row_counts(store_source(store)).collect()
    assert (run.label, run.is_promoted, run.result_rows) == (
        "final",
        False,
        sum(row["cohorts"] for row in totals),
    )
    assert run.cover_rows and run.parameter_rows


def test_close_persists_quality_check_results(closed):
    quality = closed[0].area(QUALITY)
    expected = {
        "raw_checks": 15,
        "warehouse_tests": 30,
        "run_tests": 1,
        "cover_tests": 6,
        "cover_tests_by_run": 1,
    }
    assert {table: quality.read(table).count() for table in expected} == expected


def test_close_preserves_precision_quarantines_invalid_handlers_and_rejects_changed_inputs(
    store, make_book, tmp_path
):
    def write_inputs(name: str, amount: str) -> str:
        book = make_book(
            claims_header=[header("C")],
            claims_transactions=[payment("T", "C", "2020-01-01", amount)],
            assumptions_by_group=[assumptions()] * 2,
            assumptions_global=global_parameter_rows(),
            claims_handlers=[
                handler_row("H1"),
                handler_row("H1", group="B"),
                handler_row("H2"),
            ],
        )
        landing.export_csv(
            store.spark,
            book.table,
            [*schemas.EXTRACT_SCHEMAS, *schemas.ASSUMPTION_SCHEMAS],
            f"{tmp_path}/{name}",
        )
        return f"{tmp_path}/{name}"

    run_close = partial(close.year_end_close, store, valuation_date=date(2025, 12, 31))
    amount = "3469135780246914.57"
    with stopped_at("claims_header"):
        run_close(write_inputs("abandoned", "1.01"))
    assert {
        row.paid_to_date for row in run_close(write_inputs("final", amount)).collect()
    } == {Decimal(amount)}
    quality = store.area(QUALITY)
    read_table = store_source(store)
    failures = column_by_key(
        quality.read("assumption_tests").filter("NOT passed"), "failures", "target"
    )
    assert failures == {"assumptions_by_group.key": 1, "claims_handlers.key": 1}
    assert [
        row.handler_id for row in quality.read("claims_handlers_set_aside").collect()
    ] == ["H1", "H1"]
    with pytest.raises(ValueError, match="other inputs"):
        run_close(f"{tmp_path}/abandoned")
    assert column_by_key(read_table("fct_claim"), "cumulative_paid", "handler_id") == {
        "H2": Decimal(amount)
    }


def test_landing_profile_and_assumption_sheet_match_loaded_data(closed, odd_book):
    profile = index_by_key(
        landing.profile_landing_tables(closed[0]), "table_name", "column_name"
    )["claims_header", "rating_group"]
    groups = [row.rating_group for row in odd_book.table("claims_header").collect()]
    non_null = [group for group in groups if group is not None]
    assert list(profile.values())[2:] == [
        len(groups),
        groups.count(None),
        len(set(non_null)),
        len("".join(non_null)),
    ]
    sheet = index_by_key(
        landing.build_assumption_sheet(store_source(closed[0])),
        "portfolio_id",
        "rating_group",
    )
    assert [sheet[key]["handler_count"] for key in [(1, "A"), (1, "B"), (2, "B")]] == [
        3,
        1,
        0,
    ]
    assert (
        len(sheet),
        sheet[3, "A"]["plan_loss_ratio"],
        sheet[3, "A"]["cred_full"],
    ) == (8, None, 40)


@pytest.mark.parametrize("table", schemas.EXTRACT_SCHEMAS)
def test_landing_table_matches_source_extract_after_reload(closed, odd_book, table):
    landed_df = closed[0].area(LANDING).read_as_written(table)
    source_df = odd_book.table(table)
    actual_df = landed_df.dropna(subset=["_source_file", "_loaded_at"]).drop(
        "_source_file", "_loaded_at"
    )
    assert_same_rows(
        actual_df,
        (
            source_df.fillna({"amount": ""})
            if "amount" in source_df.columns
            else source_df
        ),
    )


def test_cli_promotes_publishes_and_queries_store(spark, closed, odd_folder, tmp_path):
    store, totals = closed
    root = store.folder.path
    run_id = store_source(store)(runs.REGISTRY_TABLE).first().run_id
    assert cli.main(["promote", root, "run_unknown"]) == 1
    assert cli.main(["promote", root, run_id]) == 0
    assert cli.main(["publish", root, "--output", f"{tmp_path}/headlines"]) == 0
    assert (
        cli.main(
            ["query", root, "chain_ladder", "--output", f"{tmp_path}/chain_ladder"]
        )
        == 0
    )
    booked = column_by_key(
        spark.read.parquet(f"{tmp_path}/headlines"), "booked_reserve", "portfolio_id"
    )
    reserves = column_by_key(totals, "reserve", "portfolio_id", "method", "scenario")
    assert (
        booked[1] == pytest.approx(reserves[1, "BornhuetterFerguson", "Base"])
        and booked[1]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chain_ladder"),
        run_duckdb_query(load_statement("chain_ladder"), odd_folder),
    )


def test_dimensions_are_loaded_validated_and_published_with_date_dimension(
    closed, odd_book, odd_folder, tmp_path
):
    store = closed[0]
    (tmp_path / "dim_rating_group.csv").write_text(
        'rating_group,label\nA," Vans, ""light"" "\nZ,""\n,nameless\n'
    )
    (tmp_path / "dim_development_age.csv").write_text(
        "dev_age_months,sequence_order\n12,1\n12,1\n"
    )
    assert cli.main(["load-dimensions", store.folder.path, str(tmp_path)]) == 0
    failures = column_by_key(
        store.area(QUALITY).read("dimension_tests").filter("NOT passed"),
        "test_name",
        "target",
    )
    assert failures == {
        "dim_rating_group.rating_group": "not_null",
        "dim_development_age.key": "unique",
    }
    usage = index_by_key(landing.count_dimension_usage(store, odd_book), "member")
    assert [usage[member]["label"] for member in "AZB"] == [' Vans, "light" ', "", None]
    assert {member for member, row in usage.items() if row["is_loaded"]} == {
        "A",
        "Z",
        None,
        "12",
    }
    assert (
        sum(row["transaction_rows"] for row in usage.values()) == odd_book.valid.count()
    )
    dashboard.publish_report(store, store_source(store))
    assert set(
        index_by_key(store.release(REPORT).read("dim_rating_group"), "rating_group")
    ) == {"A", "Z", None}
    assert_same_rows(
        store.release(REPORT).read("dim_date"),
        run_duckdb_query(load_statement("date_dim"), odd_folder),
    )


def test_cli_fails_on_missing_files_and_mismatched_valuation_date(
    closed, tmp_path, caplog
):
    root = closed[0].folder.path
    assert cli.main(["land", root, f"{tmp_path}/nowhere"]) == 1
    assert cli.main(["reserve", root, "--valuation-date", "2024-12-31"]) == 1
    assert (
        "PATH_NOT_FOUND" in caplog.text
        and "not built for valuation date 2024-12-31" in caplog.text
    )


def test_cli_streamed_triangle_matches_batch_query(
    spark, closed, odd_book, odd_folder, tmp_path
):
    odd_book.table("claims_transactions").repartition(2).write.parquet(
        f"{tmp_path}/inbox/claims_transactions"
    )
    options = ["--files-per-batch", "1", "--output", f"{tmp_path}/cells"]
    assert (
        cli.main(
            ["stream", closed[0].folder.path, f"{tmp_path}/inbox", "triangle", *options]
        )
        == 0
    )
    cells_df = spark.read.parquet(f"{tmp_path}/cells").drop("late_paid")
    assert_same_rows(
        cells_df, run_duckdb_query(load_statement("paid_triangle"), odd_folder)
    )


def test_cli_initialises_claim_table_then_merges_into_it(spark, closed, tmp_path):
    for action in ("inserted", "unchanged"):
        output = f"{tmp_path}/{action}"
        assert (
            cli.main(
                [
                    "merge",
                    closed[0].folder.path,
                    "--since",
                    "2025-01-01",
                    "--output",
                    output,
                ]
            )
            == 0
        )
        assert list(index_by_key(spark.read.parquet(output), "merge_action")) == [
            action
        ]


def test_labels_round_trip_through_answer_key(spark, store, csv_folder, odd_book):
    landing.load_answer_key(store, csv_folder)
    for table in schemas.LABEL_SCHEMAS:
        assert_same_rows(
            label_source(spark, store.folder.path)(table), odd_book.table(table)
        )
    counts_df = (
        landing.read_answer_key(store)
        .groupBy("table_name")
        .agg(F.count("issue_type"), F.count("true_ultimate"))
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("claims_header", 0, 59),
        ("claims_transactions", 80, 0),
    ]


def test_load_assumptions_rejects_duplicate_keys(spark, store, make_book, tmp_path):
    invalid_book = make_book(assumptions_by_group=[assumptions(), assumptions()])
    landing.export_csv(
        spark, invalid_book.table, schemas.ASSUMPTION_SCHEMAS, f"{tmp_path}/csv"
    )
    with pytest.raises(ValueError, match="assumptions_by_group.key fails unique"):
        landing.load_assumptions(store, f"{tmp_path}/csv")
    assert not store.area(ASSUMPTIONS).folder.exists()


def test_record_runs_is_idempotent_and_logs_applied_trend(store, odd_book, odd_folder):
    runs.import_history(store, odd_book.table)
    read_table = store_source(store)
    book = odd_book.using(context=materialise(odd_book.context))
    registry_before = index_by_key(
        runs.get_registry_with_row_counts(read_table), "run_id"
    )
    run_ids = runs.record_runs(
        store, book, "BOTH", trend_value=0.06, now=FIXED_TIMESTAMP
    )
    registry_after = index_by_key(
        runs.get_registry_with_row_counts(read_table), "run_id"
    )
    assert run_ids == ["run_20260203_040506_assumed", "run_20260203_040506_estimated"]
    assert {registry_after[run_id]["invocation_id"] for run_id in run_ids} == {
        "inv_20260203_040506"
    }
    assert {
        run_id: row for run_id, row in registry_after.items() if run_id not in run_ids
    } == registry_before
    trends_df = read_table("parameter_history").filter(
        "parameter_name = 'loss_trend' AND portfolio_id = 1"
    )
    assert [
        column_by_key(trends_df, "value", "run_id")[run_id] for run_id in run_ids
    ] == [0.06, 0.1]
    variants = as_dicts(run_duckdb_query(load_statement("trend_variants"), odd_folder))
    key_cols = "portfolio_id", "rating_group", "method"
    for run_id, variant in zip(run_ids, ("Override", "Estimated")):
        results_df = read_table("reserve_history").filter(
            (F.col("run_id") == run_id) & (F.col("scenario") == "Base")
        )
        reserves = column_by_key(
            results_df.groupBy(*key_cols).agg(strict_sum("reserve").alias("reserve")),
            "reserve",
            *key_cols,
        )
        expected = [
            row
            for row in variants
            if (row["variant"], row["scenario"]) == (variant, "Base")
        ]
        assert reserves == pytest.approx(column_by_key(expected, "reserve", *key_cols))
    runs.record_runs(store, book, "both", now=FIXED_TIMESTAMP)
    assert (
        index_by_key(runs.get_registry_with_row_counts(read_table), "run_id")
        == registry_after
    )


def test_record_runs_rejects_unknown_trend_source(store, odd_book):
    with pytest.raises(ValueError, match="trend_source"):
        runs.record_runs(store, odd_book, "guessed")


def test_only_complete_runs_can_be_promoted(store, odd_book):
    def get_promoted_run_ids():
        return set(
            index_by_key(
                store_source(store)(runs.REGISTRY_TABLE).filter("is_promoted"), "run_id"
            )
        )

    runs.import_history(store, odd_book.table)
    assert runs.get_latest_complete_run(store_source(store)) == "run_2_estimated"
    for incomplete_run_id in ("run_0_unregistered", "run_3_assumed"):
        with pytest.raises(LookupError):
            runs.promote_run(store, incomplete_run_id)
    with stopped_at(runs.REGISTRY_TABLE):
        runs.promote_run(store, "run_1_assumed")
    assert get_promoted_run_ids() == {"run_1_assumed", "run_2_estimated"}
    runs.promote_run(store, "run_1_assumed")
    assert get_promoted_run_ids() == {"run_1_assumed"}


def test_merge_matches_full_rebuild_and_is_idempotent(store, odd_book, odd_folder):
    is_new = F.col("received_at") >= utc_timestamp("2023-07-01")
    incremental_dfs = [odd_book.table(table).filter(is_new) for table in CLAIM_TABLES]
    initial_tables = {
        table: odd_book.table(table).filter(~is_new) for table in CLAIM_TABLES
    }
    merge.init_claim_table(
        store, lambda table: initial_tables.get(table) or odd_book.table(table)
    )
    for expected_actions in ({"inserted", "updated", "unchanged"}, {"unchanged"}):
        merge.merge_claims(store, odd_book.table, *incremental_dfs)
        merged = as_dicts(merge.read_merged_claims(store))
        assert {row.pop("merge_action") for row in merged} == expected_actions
        assert_same_rows(
            merged, run_duckdb_query(load_statement("claim_fact"), odd_folder)
        )


def test_restarted_merge_updates_existing_claim_when_median_report_lag_changes(
    store, make_book
):
    existing_headers = [
        header("undated", reported=None),
        header("prompt", reported="2020-01-03"),
    ]
    transactions = [payment("T", "undated", "2020-01-05", "7")]
    late_header = header("slow", reported="2020-01-21")
    merge.init_claim_table(
        store,
        make_book(
            claims_header=existing_headers, claims_transactions=transactions
        ).table,
    )
    assert (
        column_by_key(merge.read_merged_claims(store), "cumulative_paid", "claim_id")[
            "undated"
        ]
        == 7
    )
    source = make_book(
        claims_header=[*existing_headers, late_header], claims_transactions=transactions
    ).table
    incremental_dfs = source("claims_header").filter("claim_id = 'slow'"), source(
        "claims_transactions"
    ).limit(0)
    with stopped_at("claim_table"):
        merge.merge_claims(store, source, *incremental_dfs)
    merge.merge_claims(store, source, *incremental_dfs)
    claim = index_by_key(merge.read_merged_claims(store), "claim_id")["undated"]
    assert (claim["report_date"], claim["cumulative_paid"], claim["merge_action"]) == (
        date(2020, 1, 12),
        0,
        "updated",
    )


def test_single_row_merge_does_not_shuffle_unaffected_claims(cramped, tmp_path):
    store = Store(cramped, f"{tmp_path}/store")
    book = Book.open(cramped, write_tables(tmp_path, {}))
    transactions = [payment(f"T{n}", str(n), "2024-01-01", "5") for n in range(3000)]
    tables = {
        "claims_header": materialise(make_headers_df(cramped, 3000)),
        "claims_transactions": cramped.createDataFrame(
            make_arrow_table(
                schemas.EXTRACT_SCHEMAS["claims_transactions"], transactions
            )
        ),
        "claims_handlers": book.table("claims_handlers"),
    }
    merge.init_claim_table(store, tables.get)
    incremental_dfs = book.table("claims_header"), tables["claims_transactions"].filter(
        "claim_id = '7'"
    )
    assert (
        count_shuffled_rows(
            cramped,
            tmp_path / "log",
            partial(merge.merge_claims, store, tables.get, *incremental_dfs),
        )
        < 50
    )


def read_stored_claim_ids(store: Store) -> set[str]:
    files = Path(store.area(LANDING).folder.path).rglob("*.parquet")
    return {
        claim_id
        for file in files
        for claim_id in pq.ParquetFile(file).read(["claim_id"])[0].to_pylist()
    }


@pytest.fixture
def aged(store, make_book) -> Store:
    """Return a store whose landing area has one expired claim and one claim per retention condition."""
    book = make_book(
        claims_header=[
            *[header("expired", closed="2022-12-31")] * 2,
            header("recent", closed="2023-01-01"),
            header("reopened", closed="2021-01-01", status="Open"),
            header("paid_later", closed="2021-01-01"),
            header("undated", closed="2021-01-01"),
        ],
        claims_transactions=[
            payment("T1", "expired", "2022-12-31", "1"),
            payment("T2", "paid_later", "2023-01-01", "N/A"),
            payment("T3", "undated", None, "1"),
            payment("T4", "orphan", "2020-01-01", "1"),
        ],
    )
    store.area(LANDING).write_all({table: book.table(table) for table in CLAIM_TABLES})
    return store


def test_purge_reconciles_row_counts_and_does_not_erase_by_default_or_across_runs(
    spark, aged, caplog
):
    summary_df = retention.purge_expired(aged, 3)
    assert {portfolio: counts for portfolio, *counts in summary_df.collect()} == {
        1: [1, 4, 1, 2],
        None: [0, 0, 0, 1],
    }
    retention.purge_expired(Store(spark, aged.folder.path), 3, erase=True)
    assert "expired" in read_stored_claim_ids(aged)
    assert caplog.text.count("claims_header/all/v000001") == 2


def test_restarted_purge_completes_and_erases_expired_data(store, aged):
    store.area(LANDING).write_all(
        {
            "earned_premium": store.spark.range(1).select(
                F.lit("other").alias("claim_id")
            )
        }
    )
    store.area(LANDING).write_all(
        {
            "earned_premium": store.spark.range(1).select(
                F.lit("table").alias("claim_id")
            )
        }
    )
    with stopped_at("claims_header"):
        retention.purge_expired(store, 3, erase=True)
    assert store.area(LANDING).superseded("claims_transactions")
    assert column_by_key(
        retention.purge_expired(store, 3, erase=True), "claims_purged", "portfolio_id"
    ) == {1: 1, None: 0}
    assert read_stored_claim_ids(store) == {
        "recent",
        "reopened",
        "paid_later",
        "undated",
        "orphan",
        "other",
        "table",
    }
    read_table = Book(store_source(store)).table
    assert set(index_by_key(read_table("claims_header"), "claim_id")) == {
        "recent",
        "reopened",
        "paid_later",
        "undated",
    }
    assert set(index_by_key(read_table("claims_transactions"), "transaction_id")) == {
        "T2",
        "T3",
        "T4",
    }
    assert column_by_key(
        retention.purge_expired(store, 3), "claims_purged", "portfolio_id"
    ) == {1: 0, None: 0}
