"""Tests for reading and writing: atomic table writes, upserts, CSV files and other sources."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lossdev.sources import scratch
from lossdev.sources.change_log import ChangeLog, KeyedTable
from lossdev.sources.csv_files import read_csv, write_csv
from lossdev.sources.layout import store_source
from lossdev.sources.tables import catalog_source
from tests.builders import make_df, utc_timestamp
from tests.support import assert_same_rows, column_by_key

# Synthetic strings that CSV writers and readers often mishandle.
EDGE_CASE_STRINGS = [
    *[
        "a,b",
        'say "no"',
        '"',
        '""',
        "back\\slash",
        "ends\\",
        '\\"',
        " padded ",
        "\t",
        "#5",
        "N/A",
        "null",
        "NaN",
    ],
    *[
        "line\nbreak",
        "dos\r\nbreak",
        "lone\rreturn",
        "ends\r",
        "\n",
        "£５😀",
        "\N{ZWNBSP}mark",
        "a\0b",
    ],
]


def test_failed_write_preserves_previous_table_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("stop")).otherwise(1)
            ),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5
    assert store.superseded("numbers")[0].endswith("v000001")


def test_release_is_published_atomically(spark, store):
    with store.new_release("marts") as marts:
        marts.write_all({"left": spark.range(1), "right": spark.range(1)})
    with pytest.raises(InterruptedError), store.new_release("marts") as marts:
        marts.write("left", spark.range(2))
        raise InterruptedError
    assert [
        store.release("marts").read(table).count() for table in ("left", "right")
    ] == [1, 1]


def test_upserts_are_correct_after_replay_and_compaction(spark, store):
    table = KeyedTable(
        store, "totals", "key string, total bigint", ["key"], fold_every=2
    )
    batches = {0: [("a", 1), ("b", 10)], 1: [("a", 2)], 2: [("b", 20), ("c", 5)]}
    for batch_id in (0, 1, 1, 2, 2):
        table.record(
            batch_id,
            table.accumulated(
                batch_id, make_df(spark, "key string, total bigint", batches[batch_id])
            ),
        )
    assert column_by_key(table.current(), "total", "key") == {"a": 3, "b": 30, "c": 5}
    assert table.rows().count() == 4


def test_change_log_compaction_limits_file_count_and_preserves_time_travel(
    spark, store
):
    change_log = ChangeLog(store, "log", "id bigint", fold_every=3)
    for batch_id in range(31):
        change_log.record(
            batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
    assert len(change_log.rows().inputFiles()) == 3
    for cutoff in (0, 8, 9, 26, 27, 31):
        assert sorted(map(tuple, change_log.rows(cutoff).collect())) == [
            (batch_id, batch_id) for batch_id in range(cutoff)
        ]


@pytest.mark.parametrize(
    "schema", ["text string, at timestamp", "at timestamp, text string"]
)
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, schema):
    rows = [
        (text, utc_timestamp("2025-03-30 01:30:00.000123"))
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    source_df = make_df(
        spark,
        schema,
        rows if schema.startswith("text") else [row[::-1] for row in rows],
    )
    write_csv(source_df, f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", schema), source_df)


def test_read_csv_handles_windows_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'id,text\r\n1,plain\r\n2,"two\r\nlines"\r\n3,"a\nb\r"\r\n'
    )
    df = read_csv(spark, f"{tmp_path}/in.csv", "id int, text string")
    assert column_by_key(df, "text", "id") == {
        1: "plain",
        2: "two\r\nlines",
        3: "a\nb\r",
    }


@pytest.mark.parametrize("content", ["size,id\n1,2\n", "id,size\n1,large\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, f"{tmp_path}/in.csv", "id int, size int").collect()


def test_catalog_source_conforms_tables_to_declared_schema(spark):
    spark.sql(
        "SELECT 1 AS extra, NULL AS note, '0.5' AS value, 'loss_trend' AS parameter"
    ).createOrReplaceTempView("assumptions_global")
    expected = [{"parameter": "loss_trend", "value": 0.5, "note": None}]
    assert_same_rows(catalog_source(spark)("assumptions_global"), expected)


def test_store_source_rejects_label_tables(store):
    with pytest.raises(LookupError, match="labels"):
        store_source(store)("claim_outcomes")


def test_temporary_copy_uses_shared_folder_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda session: str(tmp_path))
    (tmp_path / "other").touch()
    with scratch.temporary_copy(spark, spark.range(4)) as temp_df:
        assert temp_df.count() == 4 and all(
            str(tmp_path) in path for path in temp_df.inputFiles()
        )
    assert [path.name for path in Path(tmp_path).iterdir()] == ["other"]
