"""Tests for duplicate substring removal against a brute-force count of every sliding window."""

import random
import tracemalloc
from collections import Counter
from itertools import accumulate, groupby
from os.path import commonprefix
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lossdev.llm import string_merge, suffix_dedup
from lossdev.llm.documents import MAX_BUFFERED_BYTES, reading_first
from lossdev.llm.string_merge import common_prefix, front_code, merge_runs
from lossdev.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[hash(text[i : i + length])] > 1:
                removed_mask[i : i + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        remainder = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        result.append((doc_id, remainder, [(span[0], span[-1] + 1) for span in spans]))
    return sort_rows(result)


def collect_results(result_df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_df.collect()
    )


def merge_test_runs(runs: list[list[bytes]]) -> list[tuple]:
    encoded_runs = [front_code(sorted(run)) for run in runs]
    prefix_lengths, suffixes = (
        sum((run[part] for run in encoded_runs), []) for part in (0, 1)
    )
    return list(merge_runs(prefix_lengths, suffixes, [0, *accumulate(map(len, runs))]))


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=6).map(str.encode), min_size=1, max_size=6),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_strings_with_common_prefix_lengths(runs):
    strings = sorted(sum(runs, []))
    merged = merge_test_runs(runs)
    assert [string for _, _, string in merged] == strings
    assert [prefix_length for _, prefix_length, _ in merged] == [
        len(commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert sorted(index for index, _, _ in merged) == list(range(len(strings)))


def test_loser_tree_scans_shared_prefix_once_per_run(monkeypatch):
    runs = [
        [b"x" * 1000 + b"%04d" % number for number in range(start, 800, 8)]
        for start in range(8)
    ]
    encoded_runs = [front_code(run) for run in runs]
    common_prefix_spy = Mock(wraps=common_prefix)
    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    list(
        merge_runs(
            *(sum((run[part] for run in encoded_runs), []) for part in (0, 1)),
            range(0, 801, 100),
        )
    )
    assert (
        sum(call.args[2] < 1000 for call in common_prefix_spy.call_args_list)
        == len(runs) - 1
    )


@pytest.mark.parametrize(
    ("length", "crowd"), [(60, 1024), (60, 3), (13, 1024), (3, 40)]
)
def test_removed_spans_match_brute_force_regardless_of_skew_threshold(
    cramped, monkeypatch, length, crowd
):
    monkeypatch.setattr(suffix_dedup, "FRAGMENT_WINDOWS", 150)
    rng = random.Random(length + crowd)
    alphabet = list("abé") if length > 3 else [chr(n) for n in range(48, 123)]
    base_texts = [rng.choices(alphabet, k=size) for size in (40, 50, 70, 300)]
    texts = []
    for _ in range(90):
        middle = apply_random_edits(
            rng.choice(base_texts), rng, rng.randint(0, 6), alphabet
        )[rng.randint(0, 9) :]
        texts.append(
            "".join(
                rng.choices(alphabet, k=30)
                + middle
                + rng.choices(alphabet, k=rng.randint(0, 30))
            )
        )
    rows = list(
        enumerate(
            [
                *texts,
                "z" * length,
                "y" * (length + 1),
                "pq" * length,
                "k" * (length - 1),
            ]
        )
    )
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(cramped, rows), length, crowd)
    ) == brute_force(rows, length)


def test_fully_removes_periodic_substrings_using_few_anchors(spark):
    rng = random.Random(5)
    patterns = ["-", "ab", "abc", "= ", "0123456789"]
    rows = [
        (
            n,
            f"{prose(n, 9)}{rng.choice(patterns) * rng.randint(8, 300)}{prose(n % 7, 9)}",
        )
        for n in range(60)
    ]
    assert collect_results(
        remove_duplicate_substrings(make_documents_df(spark, rows), 100, 16)
    ) == brute_force(rows, 100)
    assert (
        len(suffix_dedup._find_anchors([b"-" * 40_000], 400, 250)["anchors"][0]) <= 200
    )


def test_handles_edge_cases_and_400_byte_min_length_boundary(spark):
    below_min = prose(1, 200)[:399]
    at_min = prose(2, 200)[:400]
    rows = [
        *make_edge_case_rows(),
        (1, f"<{below_min}>"),
        (2, f"[{below_min}]"),
        (3, f"<{at_min}>"),
        (4, f"[{at_min}]"),
        (5, at_min[:200]),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = collect_results(result_df)
    assert actual == brute_force(rows, 400)
    assert (3, b"<>", [(1, 401)]) in actual
    assert (1, f"<{below_min}>".encode(), []) in actual
    assert_conflicting_columns_preserved(result_df, "kept")


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_tasks_consume_all_input_before_yielding_batches(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "1k")
    rows = [(n, f"{prose(n, 50)} {prose(100 + n % 9, 150)}") for n in range(40)]
    docs_df = make_documents_df(session, rows)
    original_map_in_arrow = type(docs_df).mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            for result in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError(f"sent {result.schema.names} with input unread")
                yield result

        return original_map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(type(docs_df), "mapInArrow", checked_map_in_arrow)
    assert collect_results(remove_duplicate_substrings(docs_df)) == brute_force(
        rows, 400
    )


def test_iter_remainders_consumes_all_input_before_yielding():
    spans = pa.array([[(1, 3)], None], suffix_dedup.REMAINDER_TYPE["removed"].type)
    input_batches = iter([(pa.array([b"abcd", b"ef"]), spans)] * 3)
    remainders = suffix_dedup._iter_remainders(input_batches)
    first_batch = next(remainders)
    assert next(input_batches, None) is None
    assert [
        batch.field("kept").to_pylist() for batch in (first_batch, *remainders)
    ] == [[b"ad", b"ef"]] * 3


def test_buffered_results_preserve_order_in_bounded_memory():
    def make_batch(index: int) -> pa.RecordBatch:
        return pa.record_batch({"data": [bytes([index]) * (MAX_BUFFERED_BYTES // 16)]})

    buffered_identity = reading_first(iter)
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for index, result in zip(
            range(100), buffered_identity(map(make_batch, range(100))), strict=True
        ):
            assert result.equals(make_batch(index))
            assert (
                tracemalloc.get_traced_memory()[1]
                + pa.total_allocated_bytes()
                - baseline_arrow_bytes
                < 2 * MAX_BUFFERED_BYTES
            )
    finally:
        tracemalloc.stop()
    assert list(buffered_identity(iter([]))) == []
