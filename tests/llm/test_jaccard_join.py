"""Tests for the Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lossdev.llm import jaccard_join as join_module
from lossdev.llm import links
from lossdev.llm.divide_skip import InvertedIndex
from lossdev.llm.jaccard_join import drop_near_duplicates, jaccard_join
from lossdev.llm.queries import near_duplicate_components
from lossdev.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    sort_rows,
    make_edge_case_rows,
    prose,
    shingles,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support import data_folder


def brute_force(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    def is_similar(left: set, right: set) -> bool:
        return bool(left) and len(left & right) >= threshold * len(left | right)

    shingle_sets = [
        shingles((text or "").encode().lower().split(), shingle_size)
        for _, text in rows
    ]
    neighbours = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for start, row in enumerate(rows):
        component = [start]
        for member in component:
            component += [
                neighbour
                for neighbour in neighbours[member]
                if neighbour not in component
            ]
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        result.append(
            (*row, len(shingle_sets[start]), component_id, len(neighbours[start]))
        )
    return result


def make_near_duplicate_rows(seed: int) -> list[tuple]:
    """Generate duplicates, near duplicates on both sides of the threshold, and edit chains. Most share one passage."""
    rng = random.Random(seed)
    alphabet = [f"w{n}" for n in range(6)]
    texts = []
    for length, n_variants in [
        (1, 5),
        (4, 8),
        (9, 25),
        (30, 25),
        (70, 70),
        (70, 3),
        (200, 12),
    ]:
        variants = [
            rng.choices(alphabet, k=length)
            + (prose(0, 12).split() if length > 9 else [])
        ]
        for _ in range(n_variants):
            variants.append(
                apply_random_edits(
                    rng.choice(variants), rng, rng.randint(0, 3), alphabet
                )
            )
        texts += [
            rng.choice([" ", "\n\t"])
            .join(words)
            .replace("w1", rng.choice(["w1", "W1"]))
            for words in variants
        ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=25),
    st.integers(1, 9),
)
def test_divide_skip_finds_records_meeting_min_overlap(token_sets, min_overlap):
    tokens, record_ids = np.array(
        [
            (token, record_id)
            for record_id, token_set in enumerate(token_sets)
            for token in token_set
        ]
    ).T
    actual = InvertedIndex(tokens, record_ids, 12).search(
        np.array(list(token_sets[-1])), min_overlap, len(token_sets) - 1
    )
    overlaps = [
        (record_id, len(token_set & token_sets[-1]))
        for record_id, token_set in enumerate(token_sets[:-1])
    ]
    assert list(zip(*actual)) == [
        (record_id, overlap)
        for record_id, overlap in overlaps
        if overlap >= min_overlap
    ]


@pytest.mark.parametrize(
    ("size", "threshold", "block_sets"),
    [(5, "3/4", 128), (5, "3/4", 7), (2, "1/2", 20)],
)
def test_links_match_brute_force_regardless_of_block_size(
    cramped, monkeypatch, size, threshold, block_sets
):
    monkeypatch.setattr(join_module, "BLOCK_SETS", block_sets)
    rows = make_near_duplicate_rows(block_sets)
    result_df = jaccard_join(
        make_documents_df(cramped, rows), size, float(Fraction(threshold))
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force(rows, size, Fraction(threshold))
    )


def test_dedup_keeps_min_id_per_component_when_groups_span_many_blocks(
    cramped, monkeypatch
):
    monkeypatch.setattr(join_module, "BLOCK_SETS", 3)
    monkeypatch.setattr(links, "FIRST_TILES", 1)
    rows = make_near_duplicate_rows(3)
    expected = [
        row[:2] for row in brute_force(rows, 5, Fraction(3, 4)) if row[0] == row[3]
    ]
    assert sort_rows(
        drop_near_duplicates(make_documents_df(cramped, rows)).collect()
    ) == sort_rows(expected)


def test_template_shared_by_thousands_of_documents_is_searched_once(spark, monkeypatch):
    # Instances of template 1 match each other, those of 2 match only the bare template, and those of 3 match nothing.
    def make_templated_row(doc_id: int, template_id: int, n_unique_words: int) -> tuple:
        return doc_id, " ".join(
            [
                prose(template_id, 44),
                *(f"own{doc_id}-{i}" for i in range(n_unique_words)),
            ]
        )

    rows = [make_templated_row(n, 1, 1) for n in range(3000)] + [
        make_templated_row(n, 2, 10) for n in range(3000, 4000)
    ]
    rows += [make_templated_row(4000, 2, 0)] + [
        make_templated_row(n, 3, 10) for n in range(4001, 5000)
    ]
    original_search_tiles = links.search_tiles
    searched_row_counts = []

    def search_tiles_spy(members_df, *args):
        searched_row_counts.append(members_df.count())
        return original_search_tiles(members_df, *args)

    monkeypatch.setattr(links, "search_tiles", search_tiles_spy)
    actual = sorted(
        jaccard_join(make_documents_df(spark, rows))
        .select("doc_id", "component_id", "n_links")
        .collect()
    )
    expected = (
        [(0, 2999)] * 3000
        + [(3000, 1)] * 1000
        + [(3000, 1000)]
        + [(n, 0) for n in range(4001, 5000)]
    )
    assert [row[1:] for row in actual] == expected
    assert searched_row_counts == [2]


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "A b"),
        (4, "a\tB"),
        (5, "a b c"),
    ]
    result_df = jaccard_join(with_conflicting_columns(make_documents_df(spark, rows)))
    actual = result_df.select(
        "doc_id", "text", "n_shingles", "component_id", "n_links"
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows, 5, Fraction(3, 4)))
    assert {
        row.doc_id: row.component_id for row in actual if row.doc_id in range(6)
    } == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}
    assert_conflicting_columns_preserved(result_df, "n_links")


def test_dedup_keeps_one_row_per_component_and_all_blank_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (-2, ""),
        (9, prose(1, 90)),
        (8, prose(1, 91)),
        (10, prose(1, 90)),
    ]
    expected = [*dict.fromkeys(make_edge_case_rows()), (8, prose(1, 91))]
    assert sort_rows(
        drop_near_duplicates(make_documents_df(spark, rows)).collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_query_matches_duckdb_reference(spark):
    data_dir = data_folder("sf0.01")
    actual = near_duplicate_components(spark, data_dir).collect()
    assert sort_rows(actual) == run_duckdb_query(
        NEAR_DUPLICATE_COMPONENTS_SQL, data_dir
    )
