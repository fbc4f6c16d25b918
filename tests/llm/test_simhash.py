"""Tests for SimHash fingerprints and Hamming distance search against brute-force reference implementations."""

import math
import random
from collections import Counter
from functools import partial
from itertools import product

import pytest
from pyspark.sql import functions as F

from lossdev.llm import simhash
from lossdev.llm.documents import with_doc_key
from lossdev.llm.frames import staged
from lossdev.llm.simhash import (
    fingerprint,
    find_hamming_neighbours,
    hamming_similarity,
    find_near_duplicates,
)
from lossdev.llm.words import SPACED_LOWER, hash_ngrams, split_words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    shingles,
    with_conflicting_columns,
)
from tests.support import count_shuffled_rows

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    term_counts = Counter(
        hash_ngrams(split_words([(text or "").encode()], SPACED_LOWER), 3)[0].tolist()
    )
    weights = {
        term: round(16 * (1 + math.log(count))) for term, count in term_counts.items()
    }
    votes = [
        sum(weight if term >> bit & 1 else -weight for term, weight in weights.items())
        for bit in range(64)
    ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark):
    rows = [*make_edge_case_rows(), (1, prose(1, 300, 3)), (2, "one"), (3, "ONE")]
    actual = (
        make_documents_df(spark, rows).select("doc_id", fingerprint("text")).collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_similarity_decreases_as_more_trailing_words_change(spark):
    cases = product(range(40), (400, 380, 200, 0))
    rows = [
        (
            n_shared,
            prose(n, 400),
            f"{prose(n, n_shared)} {prose(n + 99, 400 - n_shared)}",
        )
        for n, n_shared in cases
    ]
    pairs_df = make_documents_df(spark, rows, "kept int, text string, other string")
    means = dict(
        pairs_df.groupBy("kept")
        .agg(F.avg(hamming_similarity(fingerprint("text"), fingerprint("other"))))
        .collect()
    )
    assert means == pytest.approx(
        {n_shared: 1 - math.acos(n_shared / 400) / math.pi for n_shared in means},
        abs=0.03,
    )


@pytest.mark.parametrize(
    ("radius", "blocks", "block_size"), [(3, 6, 512), (3, 4, 9), (0, 1, 512)]
)
def test_links_all_fingerprints_within_hamming_radius(
    cramped, monkeypatch, radius, blocks, block_size
):
    monkeypatch.setattr(simhash, "BLOCK_FINGERPRINTS", block_size)
    rng = random.Random(blocks)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(190):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    adjacency = [
        {
            j
            for j, right in enumerate(fingerprints)
            if (left ^ right).bit_count() <= radius
        }
        for left in fingerprints
    ]
    class_ids = list(range(len(fingerprints)))
    for _ in fingerprints:
        class_ids = [min(class_ids[j] for j in neighbours) for neighbours in adjacency]
    rows = [(n, to_signed_int64(bits)) for n, bits in enumerate(fingerprints)]
    actual = find_hamming_neighbours(
        make_documents_df(cramped, rows, FINGERPRINT_SCHEMA), radius, blocks
    ).collect()
    expected = [
        (*row, class_id, len(neighbours) - 1)
        for row, class_id, neighbours in zip(rows, class_ids, adjacency)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_links_near_duplicates_only_at_or_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_WIDE_FINGERPRINTS", 25)
    # Truncated texts keep 120 or 119 of the original 160 shingles, and fall in the next lower power-of-two size bucket.
    texts = [prose(n, length) for n in range(40) for length in (164, 124 - n % 2)]
    rows = [
        *enumerate(texts),
        (80, "One two"),
        (81, "one  TWO"),
        *make_edge_case_rows(),
    ]
    shingle_sets = [
        shingles((text or "").encode().lower().split(), 5) for _, text in rows
    ]
    expected = []
    for (doc_id, _), left in zip(rows, shingle_sets):
        similar_ids = [
            row[0]
            for row, right in zip(rows, shingle_sets)
            if left and 4 * len(left & right) >= 3 * len(left | right)
        ]
        expected.append(
            (doc_id, min(similar_ids or [doc_id]), max(len(similar_ids) - 1, 0))
        )
    result_df = find_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert sort_rows(
        result_df.select("doc_id", "class_id", "n_links").collect()
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result_df, "n_links")


def test_candidate_search_shuffle_scales_linearly_with_document_count(
    cramped, monkeypatch, tmp_path
):
    monkeypatch.setattr(simhash, "BLOCK_WIDE_FINGERPRINTS", 50)

    def measure_shuffle(n_docs: int) -> int:
        keyed_df = with_doc_key(
            make_documents_df(cramped, [(n, prose(n, 30)) for n in range(n_docs)])
        )
        return count_shuffled_rows(
            cramped,
            tmp_path / f"log{n_docs}",
            partial(simhash._find_candidates, keyed_df, 5, 0.75, staged),
        )

    assert measure_shuffle(1500) <= 5.2 * measure_shuffle(300)


@pytest.mark.parametrize("block_size", [256, 2])
def test_all_near_duplicates_are_candidates_regardless_of_block_size(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(simhash, "BLOCK_WIDE_FINGERPRINTS", block_size)
    cluster = [f"{prose(-1, 100)} {prose(n, 3)}" for n in range(30)]
    pairs = [prose(n, length) for n in range(300) for length in (44, 34)]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                [*cluster, *pairs, "", *(prose(n, 44) for n in range(300, 400)), None]
            )
        ),
    )
    candidates = simhash._find_candidates(
        with_doc_key(docs_df), 5, 0.75, staged
    ).collect()
    assert sorted(row.doc.id for row in candidates) == list(
        range(len(cluster) + len(pairs))
    )


def test_distant_fingerprints_sharing_a_blocking_key_are_not_candidates(spark):
    rows = [(n, f"{prose(-1 - n // 2, 44)} {prose(1000 + n, 60)}") for n in range(400)]
    fingerprints = simhash._compute_wide_fingerprints(
        [text.encode() for _, text in rows], 5, 0.75
    )
    bits = [int.from_bytes(packed_bits, "big") for packed_bits in fingerprints["bits"]]
    shared_key_ids = [
        n
        for n, _ in rows
        if (fingerprints["keys"][n] == fingerprints["keys"][n ^ 1]).any()
    ]
    within_radius_ids = [
        n
        for n in shared_key_ids
        if (bits[n] ^ bits[n ^ 1]).bit_count() <= simhash.choose_hamming_radius(0.75)
    ]
    candidates = simhash._find_candidates(
        with_doc_key(make_documents_df(spark, rows)), 5, 0.75, staged
    ).collect()
    assert (
        sorted(row.doc.id for row in candidates) == within_radius_ids != shared_key_ids
    )


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, None), (2, None), (None, 7), (5, 6), (5, 6), (None, -1)]
    result_df = find_hamming_neighbours(
        with_conflicting_columns(make_documents_df(spark, rows, FINGERPRINT_SCHEMA))
    )
    expected = [
        (1, 1, 0),
        (2, 2, 0),
        (None, 5, 2),
        (5, 5, 2),
        (5, 5, 2),
        (None, None, 0),
    ]
    assert sort_rows(
        result_df.select("doc_id", "class_id", "n_links").collect()
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result_df, "n_links")


def test_empty_input_returns_no_rows(spark):
    assert (
        find_hamming_neighbours(
            make_documents_df(spark, []).withColumn("fingerprint", fingerprint("text"))
        ).collect()
        == []
    )
