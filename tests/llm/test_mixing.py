"""Tests for source mixing: hand-computed targets, budgets and weighted sampling probabilities."""

from collections import defaultdict

import numpy as np
import pytest

from lossdev.llm.mixing import mix_sources, repeat_documents
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def group_by_source(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_from_capped_sources_and_allocates_full_epochs_first(
    cramped,
):
    # In code point order, the weights are B 5, a 2, é 1 and null 5. The budget is 9,000 words. B is capped first, then a.
    sizes = {"B": 500, "a": 900, "é": 2000, None: 2600}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    docs_df = make_documents_df(
        cramped,
        [(n, prose(n, 7 + n % 2 * 6), source) for n, source in enumerate(sources)],
        SOURCE_DOCUMENT_SCHEMA,
    )
    mix_df = mix_sources(docs_df, (5, 2, 1), budget=1.5)
    rows_by_source = group_by_source(mix_df.collect())
    targets = {"B": 1000, "a": 1800, "é": 6200 / 6, None: 5 * 6200 / 6}
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [targets[source]] * len(rows)
        )
        assert (
            abs(sum(row.size * row.copies for row in rows) - targets[source]) <= 13 / 2
        )
    copies = {
        source: {row.copies for row in rows} for source, rows in rows_by_source.items()
    }
    assert copies == {"B": {2}, "a": {2}, "é": {0, 1}, None: {1, 2}}
    assert sort_rows(
        mix_sources(docs_df.repartition(3), (5, 2, 1), budget=1.5).collect()
    ) == sort_rows(mix_df.collect())
    expected = [
        (row.doc_id, epoch) for row in mix_df.collect() for epoch in range(row.copies)
    ]
    assert sort_rows(
        repeat_documents(mix_df).select("doc_id", "epoch").collect()
    ) == sort_rows(expected)


def test_sampling_is_weighted_by_quality(spark):
    qualities = [1.0, 3.0, None, float("nan")]
    rows = [
        (n, "word", "web" if n < 12_000 else "unlisted", qualities[n % 4])
        for n in range(12_100)
    ]
    actual = mix_sources(
        make_documents_df(spark, rows, f"{SOURCE_DOCUMENT_SCHEMA}, grade double"),
        {"web": 1},
        0.2,
        quality="grade",
    ).collect()
    low_quality_rate, high_quality_rate, *unscored_rates = (
        np.mean([row.copies for row in sorted(actual)[i:12_000:4]]) for i in range(4)
    )
    assert np.log(1 - high_quality_rate) / np.log(
        1 - low_quality_rate
    ) == pytest.approx(3, rel=0.15)
    assert max(unscored_rates) < 0.005
    assert {(row.target, row.copies) for row in actual if row.source == "unlisted"} == {
        (0, 0)
    }


def test_handles_edge_cases_and_budget_exceeding_all_caps(spark):
    rows = [
        (*row, source) for row in make_edge_case_rows() for source in ("web", None)
    ] + [(1, None, "empty")]
    mix_df = mix_sources(
        with_conflicting_columns(
            make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
        ),
        (1,),
        budget=9,
    )
    expected = [
        (*row, len((row[1] or "").encode().split()), 0 if row[2] == "empty" else 2)
        for row in rows
    ]
    assert sort_rows(
        mix_df.select("doc_id", "text", "source", "size", "copies").collect()
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(mix_df, "size", "copies")


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA), (5, 2, 1)
        ).collect()
        == []
    )
