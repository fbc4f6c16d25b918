"""Load CSV files into a store. Each table is read from ``<folder>/<table>.csv``, a single file or a directory."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossdev import schemas
from lossdev.book import Book
from lossdev.jobs.quality import report
from lossdev.operators import slices
from lossdev.operators.claims import pool_sizes
from lossdev.operators.relational import explode_rows, create_literal_df, union_all
from lossdev.operators.reserving import global_parameters, reserving_basis
from lossdev.operators.skew import aggregate_high_cardinality, get_max_buffered_rows
from lossdev.operators.warehouse_tests import (
    ASSUMPTION_KEYS,
    DIMENSION_KEYS,
    run_key_tests,
)
from lossdev.session import run_concurrently
from lossdev.sources.csv_files import read_csv, add_load_metadata, write_csv
from lossdev.sources.layout import (
    GROUND_TRUTH,
    ASSUMPTIONS,
    DIMENSIONS,
    LANDING,
    read_dimensions,
)
from lossdev.sources.scratch import materialise
from lossdev.sources.store import Store
from lossdev.sources.tables import Source
from lossdev.vocabulary import COHORT_KEY, GROUP_KEY

# The audit file uses the issue log layout: table name, record key and issue details.
AUDIT_FILE_SCHEMA = (
    "`table` string, key string, issue_type string, detail string, audited_on date"
)


def export_csv(
    spark: SparkSession,
    source: Source,
    tables: Iterable[str],
    folder: str,
    gzip: bool = False,
) -> None:
    """Export tables as CSV in the layout the loaders expect."""
    run_concurrently(
        spark,
        [
            partial(write_csv, source(table), f"{folder}/{table}.csv", gzip)
            for table in tables
        ],
    )


def export_answer_key(spark: SparkSession, source: Source, folder: str) -> None:
    """Export claim outcomes and payment audits in the layout :func:`load_answer_key` expects."""
    audits_df = source("payment_audits").select(
        F.lit("claims_transactions").alias("table"),
        F.col("transaction_id").alias("key"),
        "issue_type",
        "detail",
        "audited_on",
    )
    tables = {"claim_outcomes": source("claim_outcomes"), "payment_audits": audits_df}
    export_csv(spark, tables.get, tables, folder)


def land_extract(store: Store, folder: str) -> None:
    """Overwrite the four landing tables with the raw extract, adding the source file and load timestamp.

    No rows are rejected, trimmed or merged. Blank amounts stay empty strings so the quality checks can flag them.
    """
    tables = {
        table: add_load_metadata(_read_table(store.spark, folder, table))
        for table in schemas.EXTRACT_SCHEMAS
    }
    tables["claims_transactions"] = tables["claims_transactions"].withColumn(
        "amount", F.coalesce("amount", F.lit(""))
    )
    store.area(LANDING).write_all(tables)


def profile_landing_tables(store: Store) -> DataFrame:
    """Return control totals for the landing tables, one row per column, to reconcile against the source export."""
    return union_all(
        _profile_columns(store.area(LANDING).read(table), table)
        for table in schemas.EXTRACT_SCHEMAS
    )


def load_answer_key(store: Store, folder: str) -> None:
    """Overwrite the two label tables in the ground truth area, which the engine and reports cannot read."""
    outcomes_df = _read_table(store.spark, folder, "claim_outcomes")
    issues_df = read_csv(
        store.spark, f"{folder}/payment_audits.csv", AUDIT_FILE_SCHEMA
    ).withColumnRenamed("table", "table_name")
    tables = {"claim_outcomes": outcomes_df, "issue_log": issues_df}
    timestamped_tables = {
        name: df.withColumn("_loaded_at", F.current_timestamp())
        for name, df in tables.items()
    }
    store.area(GROUND_TRUTH).write_all(timestamped_tables)


def read_answer_key(store: Store) -> DataFrame:
    """Return all ground truth labels as one DataFrame, identified by table name and record key."""
    ground_truth = store.area(GROUND_TRUTH)
    audits_df = ground_truth.read("issue_log").select(
        "table_name", F.col("key").alias("record_key"), "issue_type", "detail"
    )
    outcomes_df = ground_truth.read("claim_outcomes").select(
        F.lit("claims_header").alias("table_name"),
        F.col("claim_id").alias("record_key"),
        "true_ultimate",
    )
    return union_all([audits_df, outcomes_df])


def load_assumptions(store: Store, folder: str, set_aside: bool = False) -> None:
    """Overwrite the assumption and staff tables. Null or duplicate keys would inflate reserves and are never loaded.

    Args:
        set_aside: Report invalid keys instead of failing the load. Exact duplicates are deduplicated. Rows with a
            null key, or with conflicting values for a key, are quarantined in the quality area. The rest are loaded.

    Raises:
        ValueError: A key is invalid and ``set_aside`` is false. No assumption or staff table is overwritten.
    """
    tables = {
        table: _read_table(store.spark, folder, table)
        for table in schemas.ASSUMPTION_SCHEMAS
    }
    test_results_df = report(
        store,
        "assumption_tests",
        run_key_tests(tables.get, ASSUMPTION_KEYS),
        ~F.col("passed"),
    )
    failed_tests = test_results_df.filter(~F.col("passed")).collect()
    if failed_tests and not set_aside:
        failure_summary = ", ".join(
            f"{row.target} fails {row.test_name} {row.failures} times"
            for row in failed_tests
        )
        raise ValueError(f"assumptions were not loaded: {failure_summary}")
    for table in {row.target.split(".")[0] for row in failed_tests}:
        key_cols = ASSUMPTION_KEYS[table]
        has_invalid_key = F.greatest(
            F.count("*").over(Window.partitionBy(*key_cols)) > 1,
            *map(F.isnull, key_cols),
        )
        flagged_df = tables[table].distinct().withColumn("is_bad", has_invalid_key)
        report(store, f"{table}_set_aside", flagged_df.filter("is_bad").drop("is_bad"))
        tables[table] = flagged_df.filter("NOT is_bad").drop("is_bad")
    store.area(ASSUMPTIONS).write_all(tables)


def build_assumption_sheet(source: Source) -> DataFrame:
    """Return one row per reserved group with its applicable assumptions and handler count."""
    basis_df = reserving_basis(
        source("assumptions_by_group"), global_parameters(source("assumptions_global"))
    )
    joined_df = basis_df.join(pool_sizes(source("claims_handlers")), GROUP_KEY, "left")
    return joined_df.withColumn(
        "handler_count", F.coalesce("pool_size", F.lit(0)).cast("long")
    ).drop("pool_size")


def load_dimensions(store: Store, folder: str) -> None:
    """Overwrite both dimension tables from CSV. Null and duplicate keys are reported but still loaded."""
    tables = {
        table: read_csv(
            store.spark, f"{folder}/{table}.csv", schema, keep_empty_text=True
        )
        for table, schema in schemas.DIMENSION_SCHEMAS.items()
    }
    with store.new_release(DIMENSIONS) as dimensions:
        dimensions.write_all(tables)
        report(
            store,
            "dimension_tests",
            run_key_tests(dimensions.read, DIMENSION_KEYS),
            ~F.col("passed"),
        )


def count_dimension_usage(store: Store, book: Book) -> DataFrame:
    """Count the book's fact rows per dimension member, including fact values with no matching member."""
    dimensions = read_dimensions(store)
    book = book.using(
        valid=materialise(
            book.valid.select(
                *COHORT_KEY, "transaction_date", "transaction_type", "amount"
            )
        )
    )
    facts = {
        "claim_rows": book.claim_cohorts,
        "transaction_rows": book.valid,
        "triangle_rows": book.triangle,
        "premium_rows": book.premium_rates,
    }
    return slices.dimension_usage(
        dimensions["dim_rating_group"], dimensions["dim_development_age"], facts
    )


def _read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_csv(spark, f"{folder}/{table}.csv", schemas.SCHEMAS[table])


def _value_counts(df: DataFrame) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` in each column.

    Columns whose distinct values fit in task memory share one shuffle. Each high-cardinality column is shuffled
    separately before aggregation.
    """
    max_rows, high_cardinality_cols = get_max_buffered_rows(df.sparkSession), []
    if df.count() > max_rows:
        cardinalities = df.agg(*map(F.approx_count_distinct, df.columns)).first()
        high_cardinality_cols = [
            name
            for name, cardinality in zip(df.columns, cardinalities)
            if cardinality > max_rows
        ]
    unpivot_exprs = {
        name: {"column_name": name, "value": F.col(name).cast("string")}
        for name in df.columns
    }
    count_expr = F.count("*").alias("n")
    count_dfs = [
        aggregate_high_cardinality(df.select(name), [name], count_expr).select(
            explode_rows(unpivot_exprs[name]), "n"
        )
        for name in high_cardinality_cols
    ]
    if low_cardinality_exprs := [
        exprs
        for name, exprs in unpivot_exprs.items()
        if name not in high_cardinality_cols
    ]:
        count_dfs.append(
            df.select(explode_rows(*low_cardinality_exprs))
            .groupBy("column_name", "value")
            .agg(count_expr)
        )
    return union_all(count_dfs)


def _profile_columns(df: DataFrame, table: str) -> DataFrame:
    lossless_cols = {
        name: F.unix_micros(name) if dtype == "timestamp" else F.col(name)
        for name, dtype in df.dtypes
    }
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    placeholder_df = create_literal_df(
        df.sparkSession, *[{"column_name": name, "n": 0} for name in lossless_cols]
    )
    value, count = F.col("value"), F.col("n")
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        union_all([_value_counts(df.withColumns(lossless_cols)), placeholder_df])
        .groupBy(F.lit(table).alias("table_name"), "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.coalesce(F.length(value), F.lit(0)) * count).alias("total_chars"),
        )
        .withColumn(
            "total_chars",
            F.when(F.col("column_name").isin(string_cols), F.col("total_chars")),
        )
    )
