"""Tests for word hashing, lookups, global ordering and connected components."""

import random
import re
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossdev.llm import links
from lossdev.llm.frames import (
    bounded_sample,
    number_rows,
    with_running_totals,
    staged,
    with_group_stats,
    workspace,
)
from lossdev.llm.words import (
    ALPHANUMERIC_LOWER,
    SPACED_LOWER,
    distinct_ngrams,
    split_words,
)
from lossdev.sources.files import Folder
from lossdev.sources.scratch import shared_folder
from tests.llm.corpus import shingles

TEXTS = st.lists(
    st.text("aAb9é \t\n\0-_" + "x" * 8, max_size=60).map(str.encode), max_size=6
)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(texts, ALPHANUMERIC_LOWER)
    expected = [re.findall(rb"[a-z0-9\x80-\xff]+", text.lower()) for text in texts]
    all_words = sum(expected, [])
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == all_words
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    texts = [b"x" * pos + b"y" + b"x" * (99 - pos) for pos in range(100)]
    assert len(set(split_words(texts, SPACED_LOWER).hashes)) == 100


@given(TEXTS, st.integers(1, 5))
def test_distinct_ngram_count_matches_brute_force(texts, size):
    expected = [len(shingles(text.lower().split(), size)) for text in texts]
    assert (
        np.diff(distinct_ngrams(split_words(texts, SPACED_LOWER), size)[2]).tolist()
        == expected
    )


def test_group_stats_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(8000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 1000)
    )
    joined_df = with_group_stats(
        skewed_df, "key", "id", F.min("id").alias("least")
    ).withColumn("task", F.spark_partition_id())
    actual = joined_df.collect()
    assert all(
        (row["count"], row.least) == ((4000, 0) if row.key < 0 else (8, row.key))
        for row in actual
    )
    assert len(actual) == 8000
    assert np.bincount([row.task for row in actual]).max() < 1500


def test_row_numbers_and_running_totals_follow_global_order(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    df = spark.createDataFrame(
        [(value,) for value in values], "value long"
    ).repartition(5)
    assert [row.number for row in sorted(number_rows(df, ["value"]).collect())] == list(
        range(3000)
    )
    totals = sorted(with_running_totals(df, ["value"], ["value"], staged).collect())
    assert [row.value_before for row in totals] == [0, *accumulate(sorted(values)[:-1])]


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(5000).repartition(n), F.xxhash64("id"), 100
        ).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 100


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = staged(spark.range(3))
    folders_before = Folder(spark, shared_folder(spark)).subfolders()
    with workspace(spark) as stage:
        assert stage(spark.range(5)).count() == 5
    assert Folder(spark, shared_folder(spark)).subfolders() == folders_before
    assert external_df.count() == 3


def test_each_long_chain_forms_one_connected_component(spark):
    node_ids = random.Random(2).sample(range(60), 60)
    chains = [node_ids[:35], node_ids[35:59]]
    edges = [
        (max(pair), min(pair), 1) for chain in chains for pair in zip(chain, chain[1:])
    ]
    nodes_df = spark.range(60).select(
        F.col("id").alias("node"),
        F.lit(1).alias("copies"),
        F.col("id").alias("doc"),
        "id",
    )
    edges_df = spark.createDataFrame(edges, "node long, root long, n_links long")
    with workspace(spark) as stage:
        actual = links.classes(nodes_df, edges_df, stage).collect()
    assert {row.id: row.first for row in actual} == {
        n: min(chain) for chain in [*chains, node_ids[59:]] for n in chain
    }


def test_large_component_needs_few_comparisons_and_includes_peripheral_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "FIRST_TILES", 1)
    # Nodes are linked if at most 100 apart. A chain extends from the dense cluster's last node; one pair is separate.
    positions = [*(n % 100 for n in range(2000)), 100, 200, 300, 400, 1000, 1100, 5000]
    nodes_df = spark.createDataFrame(
        [(n, 1, n, pos) for n, pos in enumerate(positions)],
        "node copies doc place".split(),
    )
    comparisons = spark.sparkContext.accumulator(0)

    def find_edges(tile, candidate_counts):
        comparisons.add(int(candidate_counts.sum()))
        pos = tile["place"].to_numpy()
        return np.nonzero(
            (abs(pos[:, None] - pos) <= 100)
            & (np.arange(len(tile)) < candidate_counts[:, None])
        )

    with workspace(spark) as stage:
        edges_df = links.connect_tiles(
            nodes_df.withColumn("group", F.lit(0)), F.lit(100), find_edges, stage
        )
        actual = sorted(
            links.classes(nodes_df, edges_df, stage).select("place", "first").collect()
        )
    assert [row.first for row in actual] == [0] * 2004 + [2004, 2004, 2006]
    assert 0 < comparisons.value < 50 * len(positions)
