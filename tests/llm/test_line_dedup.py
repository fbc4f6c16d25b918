"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lossdev.llm.line_dedup import EditBound, dedup_lines, is_within_edit_distance
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_unit in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_unit in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_unit != right_unit),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force(rows: list[tuple], bound: EditBound) -> list[tuple]:
    def is_near_duplicate(line, other) -> bool:
        comparable = (
            min(len(line), len(other)) >= bound.min_units
            and abs(len(line) - len(other)) <= bound.max_edits
        )
        return (
            line == other or comparable and levenshtein(line, other) <= bound.max_edits
        )

    seen_lines, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for i, line in enumerate(lines):
            units = line.split() if bound.unit == "word" else line.strip()
            if units and any(is_near_duplicate(units, other) for other in seen_lines):
                removed.append(i)
            seen_lines.append(units)
        result.append(
            (
                doc_id,
                "\n".join(x for i, x in enumerate(lines) if i not in removed),
                len(lines),
                removed,
            )
        )
    return result


@given(st.text("ab", max_size=8), st.text("ab", max_size=8), st.integers(0, 4))
def test_edit_distance_check_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "bound", [EditBound(), EditBound(2, "character", 5), EditBound(0, "word", 1)]
)
def test_removed_lines_match_brute_force(cramped, bound):
    rng = random.Random(3)
    alphabet = list("abé")
    separator = " " if bound.unit == "word" else ""
    base_lines = [
        rng.choices(alphabet, k=length)
        for length in (0, 2, 5, 6, 7, 12, 31, 32, 35, 36, 48)
    ]
    lines = [
        separator.join(
            apply_random_edits(rng.choice(base_lines), rng, rng.randint(0, 5), alphabet)
        )
        for _ in range(330)
    ]
    rows = [
        (doc_id, "\n".join(lines[3 * i : 3 * i + 3]))
        for i, doc_id in enumerate(rng.sample(range(999), 110))
    ]
    assert sort_rows(
        dedup_lines(make_documents_df(cramped, rows), bound).collect()
    ) == sort_rows(brute_force(rows, bound))


def test_templated_line_is_kept_only_in_first_document(spark):
    rows = [
        (n, f"{prose(n, 9)}\nPosted by user{n} in the general forum\n\nShare")
        for n in range(400)
    ]
    actual = {
        row.doc_id: row.text
        for row in dedup_lines(make_documents_df(spark, rows)).collect()
    }
    assert actual == {n: text if n == 0 else f"{prose(n, 9)}\n" for n, text in rows}


def test_preserves_edge_case_rows_and_removes_long_near_duplicate(spark):
    rows = make_edge_case_rows()
    long_near_duplicate = (7, "extra " + dict(rows)[-4])
    result_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, [*rows, long_near_duplicate]))
    )
    assert sort_rows(result_df.select("doc_id", "text").collect()) == sort_rows(
        [*rows, (7, "")]
    )
    assert_conflicting_columns_preserved(result_df, "n_lines")


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []
