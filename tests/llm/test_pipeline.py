"""Tests for the corpus pipeline: per stage on synthetic cases, and end to end on edge-case and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from lossdev.llm import queries
from lossdev.llm.documents import read_table
from lossdev.llm.frames import staged
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, path, **tables: list[tuple]) -> str:
    for table, schema in TABLE_SCHEMAS.items():
        with_conflicting_columns(
            make_documents_df(spark, tables.get(table, []), schema)
        ).write.parquet(f"{path}/{table}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    # The toxic text and the benchmark passage are synthetic.
    cases = [
        (100, f"You worthless idiot. {prose(100, 50)}. I will hurt you."),
        (101, prose(10, 100)),
        (102, prose(11, 97)),
        (103, f"{prose(103, 80)} {prose(999, 20)}"),
    ]
    rows = [*((n, prose(n, 100)) for n in range(10, 70)), *cases]
    rows += [(n, prose(n, 2000)) for n in range(200, 380)]
    rows_with_source = [
        (doc_id, text, ("web", "books", None)[doc_id % 3]) for doc_id, text in rows
    ]
    rows_with_source += [(*row, "books") for row in make_edge_case_rows()]
    tables = {
        "documents": rows_with_source,
        "labels": [(n, 0) for n in range(10, 30)],
        "benchmark": [(1, prose(999, 30))],
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_affects_expected_rows_and_run_chains_all_stages(spark, planted):
    docs_df = read_table(spark, planted, "documents")
    columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = staged(stage(spark, docs_df, planted))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    assert [before - after for before, after in zip(id_counts, id_counts[1:4])] == [
        {100: 1},
        {101: 1, 102: 1, -5: 1},
        {103: 1},
    ]
    # Books are capped at 2 epochs, which leaves 1.5 epochs for web and 0.75 for the null source.
    assert [
        {id_counts[4][n] for n in range(first_id, 380, 3)}
        for first_id in (202, 201, 200)
    ] == [{2}, {1, 2}, {0, 1}]
    assert id_counts[5] == id_counts[4]
    assert sorted(row.slot * 24 + row.shard for row in docs_df.collect()) == list(
        range(id_counts[5].total())
    )
    assert_conflicting_columns_preserved(docs_df, "shard")
    assert sort_rows(corpus_pipeline.run(spark, planted).collect()) == sort_rows(
        docs_df.collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []


def test_queries_treat_null_text_as_empty(spark, planted):
    empty_sha256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    expected = {
        queries.shard_assignment: (-1, 8, 0, "rows"),
        queries.benchmark_contamination: (-1, 0, 0, 0, empty_sha256, False),
        queries.repeated_passages: (-1, 0, 0, 0, empty_sha256),
        queries.deduplicated_lines: (-1, 0, 0, None),
        queries.source_mix: (-1, 0),
    }
    for query, expected_prefix in expected.items():
        assert (
            query(spark, planted).filter("doc_id = -1").first()[: len(expected_prefix)]
            == expected_prefix
        )
