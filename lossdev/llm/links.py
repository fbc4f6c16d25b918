"""Connected components from candidate groups, without materialising the full edge list.

A node represents all exact duplicates of one text. A group that is too large for one task is split into blocks, and a
tile compares two blocks. Each tile emits only its nodes' link counts and a spanning forest, and the forests are then
merged by alternating large-star and small-star steps (Kiveris et al., 2014).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.frames import Stage, skew_aware_join, with_group_stats
from lossdev.session import get_shuffle_partitions

Search = Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Approximate number of tiles to search per group before computing its components is worth the cost.
FIRST_TILES = 256


def distinct_nodes(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one ``node`` id per key, with its ``copies`` and earliest ``doc``. Stage the result to keep ids stable."""
    nodes = df.groupBy(key).agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"), *aggregates
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def search_tiles(
    members: DataFrame, blocks: Column, search: Search, stage: Stage
) -> DataFrame:
    """Find links among the ``members`` of each ``group``, which is split into the given number of ``blocks``.

    ``search`` receives a tile's members and, for each, the number of leading members to compare it with. It returns
    the row indices of the two endpoints of every link.

    Returns:
        One row per tile and linked ``node``, with ``n_links`` counted in documents and the smallest reachable ``root``.
    """
    return stage(
        _search_blocks(members, search, _assign_block(blocks), blocks, front=blocks)
    )


def connect_tiles(
    members: DataFrame, blocks: Column, search: Search, stage: Stage
) -> DataFrame:
    """Find the same components as :func:`search_tiles`, but with ``n_links`` only indicating that a node has links.

    The first pass compares every block with its group's leading blocks. This completes small groups, and connects most
    of a large near-duplicate cluster in linear work. A group's largest component then becomes its core. Links inside a
    core cannot change the components, so the second pass compares only the members outside it with all others.
    """
    members = members.withColumn("blocks", blocks)
    blocks = F.col("blocks")
    leading_blocks = F.least(blocks, F.ceil(FIRST_TILES / blocks))
    summaries = stage(
        _search_blocks(
            members, search, _assign_block(blocks), blocks, front=leading_blocks
        )
    )
    pending = members.filter(blocks > leading_blocks)
    if pending.isEmpty():
        return summaries
    root = F.coalesce("root", "node")
    summaries = (
        summaries.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_connected_components(summaries, stage), "node", "left")
    )
    summaries = stage(summaries.select("node", root.alias("root"), "n_links"))
    labelled = pending.join(summaries.drop("n_links"), "node", "left").withColumn(
        "root", root
    )
    largest = F.max(F.struct("count", "root")).alias("core")
    cores = stage(
        labelled.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(F.sum("count").alias("total"), largest)
    )

    core_fraction = F.col("core.count") / F.col("total")
    core_blocks = F.ceil(blocks * core_fraction)
    non_core_blocks = F.ceil(blocks * (1 - core_fraction))
    in_core = F.col("root") == F.col("core.root")
    block = F.when(in_core, non_core_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(non_core_blocks)
    )
    second_pass = skew_aware_join(
        labelled, cores, "group", "node", weight="total"
    ).filter(non_core_blocks > 0)
    return summaries.union(
        stage(
            _search_blocks(
                second_pass,
                search,
                block,
                non_core_blocks + core_blocks,
                front=non_core_blocks,
            )
        )
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _search_blocks(
    members: DataFrame, search: Search, block: Column, blocks: Column, front: Column
) -> DataFrame:
    """Assign each member to its ``block``, and compare each group's first ``front`` blocks with all its ``blocks``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        in_high_block = tile["block"].to_numpy() > tile["low"][0].as_py()
        n_comparisons = (
            np.arange(len(tile))
            if tile["low"][0] == tile["high"][0]
            else in_high_block * np.count_nonzero(~in_high_block)
        )
        return _summarize_links(
            tile["node"].to_numpy(),
            tile["copies"].to_numpy(),
            *search(tile, n_comparisons)
        )

    n_tiles = F.when(F.col("block") < front, blocks).otherwise(front)
    replicated = members.withColumn("block", block).withColumn(
        "high", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "high"), "high": F.greatest("block", "high")}
    )
    # Tiles are compute-heavy for their size, so partition a group's tiles round-robin instead of hashing or coalescing.
    n_partitions = get_shuffle_partitions(members.sparkSession)
    row_start = F.shiftright(F.col("low") * (2 * blocks - F.col("low") - 1), 1)
    tile_index = F.hash("group").cast("long") + row_start + F.col("high")
    tiles = tiles.withColumn(
        "task", F.pmod(tile_index, F.lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")
    grouped = tiles.groupBy("task", "group", "low", "high")
    return grouped.applyInArrow(search_tile, "node long, root long, n_links long")


def _summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes.copy()
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def classes(nodes: DataFrame, summaries: DataFrame, stage: Stage) -> DataFrame:
    """Return the nodes with ``first``, the earliest ``doc`` in their component, and ``n_links`` to other documents."""
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labelled = nodes.join(_connected_components(summaries, stage), "node", "left").join(
        link_counts, "node", "left"
    )
    labelled = labelled.withColumns(
        {
            "root": F.coalesce("root", "node"),
            "n_links": F.zeroifnull("n_links") + F.col("copies") - 1,
        }
    )
    with_first_doc = with_group_stats(
        stage(labelled), "root", "node", F.min("doc").alias("first")
    )
    return with_first_doc.drop("root", "count", "node", "doc")


def _connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Rewrite edges from a ``node`` to a smaller ``root`` until each points to its component's smallest node."""
    while True:
        edges = stage(edges.select("node", "root").filter("node != root").distinct())
        endpoints = edges.select(
            F.explode(F.array("node", "root")).alias("end"), "root"
        )
        node_stats = endpoints.groupBy("end").agg(
            F.count("*").alias("count"), F.min("root").alias("least")
        )
        if node_stats.filter("least < end AND count > 1").count() == 0:
            return edges
        large_star = skew_aware_join(
            edges, node_stats.withColumnRenamed("end", "root"), "root", "node"
        )
        large_star = stage(
            large_star.select("node", F.col("least").alias("root")).distinct()
        )
        small_star = with_group_stats(
            large_star, "node", "root", F.min("root").alias("least")
        )
        edges = small_star.select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("least").alias("root"),
        )
