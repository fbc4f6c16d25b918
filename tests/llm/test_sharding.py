"""Tests for the Feistel permutation, shard assignment and the shard write/read round trip."""

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from lossdev.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)


@given(st.integers(0, 3000), st.integers(-5, 2**70))
def test_permutation_is_bijective_and_round_trips(size, seed):
    permutation = Permutation(size, seed)
    positions = permutation.position_of(np.arange(size))
    assert (
        sorted(positions)
        == permutation.number_at(positions).tolist()
        == list(range(size))
    )


def test_positions_are_uncorrelated_across_adjacent_indices_and_seeds():
    indices = np.arange(20_000)
    first, second = (Permutation(10**12, seed).position_of(indices) for seed in (0, 1))
    assert (
        np.abs(
            np.triu(np.corrcoef([indices, first, second, np.roll(first, 1)]), 1)
        ).max()
        < 0.03
    )


def test_assignment_is_balanced_contiguous_invertible_and_independent_of_partitioning(
    spark,
):
    docs_df = make_documents_df(spark, [(3 * n, f"text {n}") for n in range(1003)])
    actual = sort_rows(assign_shards(docs_df.repartition(5), 24, seed=7).collect())
    assert actual == sort_rows(assign_shards(docs_df.coalesce(1), 24, seed=7).collect())
    positions = [slot * 24 + shard for *_, shard, slot in actual]
    assert sorted(positions) == list(range(1003))
    assert (3 * Permutation(1003, 7).number_at(positions)).tolist() == [
        doc_id for doc_id, *_ in actual
    ]


def test_edge_case_rows_round_trip_through_shard_files_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows() * 3
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows)), 4
    )
    assert_conflicting_columns_preserved(sharded_df, "shard")
    write_shards(sharded_df, str(tmp_path / "shards"))
    files_by_shard = [
        sorted(shard_dir.glob("*.parquet"))
        for shard_dir in sorted((tmp_path / "shards").glob("shard=*"))
    ]
    shards = [
        [row for file in shard for row in pq.ParquetFile(file).read().to_pylist()]
        for shard in files_by_shard
    ]
    assert [[row["slot"] for row in shard] for shard in shards] == [
        list(range(size)) for size in (9, 8, 8, 8)
    ]
    assert sort_rows(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == sort_rows(rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
