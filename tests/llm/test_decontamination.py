"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from lossdev.llm.decontamination import BenchmarkMatcher, find_contamination
from lossdev.llm.queries import benchmark_contamination
from lossdev.llm.statements import BENCHMARK_CONTAMINATION_SQL
from lossdev.sources.scratch import shared_folder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import data_folder

BENCHMARK_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = "doc_id", "n_words", "hit_words", "item_ids", "contaminated"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - size + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + size], set()).add(item_id)
    result = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in (
                i
                for i in range(len(words) - length + 1)
                if words[i : i + length] in ngram_index
            ):
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[words[start : start + length]] - {None}
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, item_ids)),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize(
    ("size", "part_bytes"), [(13, 1 << 20), (13, 900), (1, 1 << 20), (4, 1 << 20)]
)
def test_finds_all_matches_regardless_of_benchmark_partitioning(
    spark, size, part_bytes
):
    rng = random.Random(size)
    lengths = [1, 2, 3, 5, 7, 12, 13, 14, 60] * 3
    items = [
        (n, prose(n, length, 4 if length > 5 else 40))
        for n, length in enumerate(lengths)
    ]
    items += [
        (100, items[8][1].upper()),
        (100, prose(99, 20)),
        (None, prose(98, 20)),
        (101, None),
        (102, "?!"),
    ]
    passages = [
        (text or "").replace(" ", ",\n")[rng.randint(0, 9) :] for _, text in items * 3
    ]
    rows = [
        (n, f"{prose(n, rng.randint(0, 400), 5)} {text}-{prose(-n, n % 9, 40)}")
        for n, text in enumerate(passages)
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, BENCHMARK_SCHEMA),
        size,
        5,
        part_bytes,
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == brute_force(
        rows, items, size
    )


def test_partitioned_benchmark_does_not_copy_documents_to_disk(spark):
    def list_scratch_files() -> set[Path]:
        return set(Path(urlparse(shared_folder(spark)).path).rglob("*.parquet"))

    items = [(n, prose(n, 30)) for n in range(12)]
    rows = [(n, prose(n if n % 3 else 3, 1000)) for n in range(300)]
    files_before = list_scratch_files()
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, items, BENCHMARK_SCHEMA),
        part_bytes=700,
    )
    assert sort_rows(result_df.select(*RESULT_COLUMNS).collect()) == brute_force(
        rows, items, 13
    )
    assert (
        0
        < sum(file.stat().st_size for file in list_scratch_files() - files_before)
        < sum(len(text) for _, text in rows) / 50
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_handles_edge_cases_exact_threshold_and_ngram_split_across_documents(
    spark, part_bytes
):
    passage = prose(1, 13).split()
    split_docs = [(1, " ".join(passage[:6])), (2, " ".join(passage[6:]))]
    rows = [
        *make_edge_case_rows(),
        *split_docs,
        (3, f"{prose(1, 13)} {prose(2, 247)}"),
        (4, f"{prose(1, 13)} {prose(2, 248)}"),
    ]
    items = [
        (10, prose(1, 13)),
        (9, prose(1, 13)),
        (8, dict(rows)[-4][-200:]),
        (7, "Éß"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows).coalesce(1))
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(make_documents_df(spark, items, BENCHMARK_SCHEMA)),
        part_bytes=part_bytes,
    )
    actual = result_df.select(*RESULT_COLUMNS).collect()
    assert sort_rows(actual) == brute_force(rows, items, 13)
    assert {row.doc_id: row.item_ids for row in actual if row.contaminated} == {
        3: ["10", "9"],
        -9: ["7"],
    }
    assert_conflicting_columns_preserved(result_df, "n_words")


def test_most_blocks_allow_max_shift_despite_single_word_item():
    long_pattern_table = BenchmarkMatcher(
        ["1", "2"], [prose(1, 500).encode(), b"short"], 13
    ).tables[0]
    assert (long_pattern_table.shifts == 11).mean() > 0.85


def test_handles_empty_inputs(spark):
    docs_df = make_documents_df(spark, [(1, "a b")])
    benchmark_df = make_documents_df(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert sort_rows(
        find_contamination(docs_df, benchmark_df.limit(0))
        .select(*RESULT_COLUMNS)
        .collect()
    ) == [(1, 2, [], [], False)]


def test_query_matches_duckdb_reference(spark):
    folder = data_folder("sf0.01")
    assert sort_rows(
        benchmark_contamination(spark, folder).collect()
    ) == run_duckdb_query(BENCHMARK_CONTAMINATION_SQL, folder)
