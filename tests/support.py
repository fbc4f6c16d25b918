"""Test helpers for comparing results and injecting job failures."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from lossdev import Store

RELATIVE_TOLERANCE = 1e-9

# Floating-point sums that should be zero leave a rounding error that depends on summation order.
ABSOLUTE_TOLERANCE = 1e-8

Rows = DataFrame | pa.Table | Iterable[Mapping]


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_duckdb_query(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


@contextmanager
def stopped_at(
    table: str, after_writing: bool = False, raising: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Inject a failure just before or after the write to `table`, and assert that the enclosed job raises."""
    original_write = Store.write

    def failing_write(store: Store, name: str, *args: object, **kwargs: object) -> str:
        if name != table:
            return original_write(store, name, *args, **kwargs)
        if after_writing:
            original_write(store, name, *args, **kwargs)
        raise InterruptedError(f"stopped at {table}")

    with patch.object(Store, "write", failing_write), pytest.raises(
        raising, match=f"stopped at {table}"
    ):
        yield


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the total number of shuffle records written by an action's tasks."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in collect_task_metrics(spark, log_dir, action)
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action with Spark event logging and return its per-task metrics. `log_dir` must not already exist."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    task_metrics = [
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_text().splitlines()
    ]
    return [metrics for metrics in task_metrics if metrics]


def as_dicts(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries, normalising timestamps to UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    records = rows.to_pylist() if isinstance(rows, pa.Table) else rows
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in records
    ]


def index_by_key(rows: Rows, *key_cols: str) -> dict:
    """Index rows by a key, which must be unique. Single-column keys are scalars; composite keys are tuples."""
    records = as_dicts(rows)
    by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_cols} is not unique"
    return by_key


def column_by_key(rows: Rows, value_col: str, *key_cols: str) -> dict:
    """Map each row's key to its value in `value_col`."""
    return {
        row_key: row[value_col]
        for row_key, row in index_by_key(rows, *key_cols).items()
    }


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance; other values must be equal."""
    actual = as_dicts(actual)
    expected = as_dicts(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row: Mapping) -> list[tuple[str, str]]:
    return [
        (name, str(value))
        for name, value in row.items()
        if value is not None and not isinstance(value, float)
    ]
