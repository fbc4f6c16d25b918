"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A document with n shingles must share T = ceil(threshold * n) of them with a match, which is a T-occurrence search in
inverted lists. The lists of a whole corpus do not fit in one task, so the search is partitioned by candidate group:

1. A prefilter counts how many of a text's shingles occur in any other text. Texts with fewer than T cannot match.
2. The remaining sets are sorted in one global order, rarest shingle first. Matches share a shingle among their first
   n - T + 1. Equivalent sets, which differ only in unique shingles, have the same matches and are searched once.
3. Each prefix shingle is assigned to a group, and a set joins the groups of its prefix. A group's id is the smallest
   nearby set id, so the shingles of a cluster of near-duplicates mostly map to the same group.
4. A group's sets are indexed and searched by DivideSkip. A link is counted in the group of its rarest common shingle.

These steps produce no false negatives, barring a hash collision between two matching documents or their shingles.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm import links
from lossdev.llm.divide_skip import InvertedIndex
from lossdev.llm.documents import with_doc_key, slice_texts, unpack_row, encode_utf8
from lossdev.llm.frames import (
    Stage,
    skew_aware_join,
    staged,
    with_group_stats,
    workspace,
)
from lossdev.llm.shingle_sieve import to_owner_id, count_shared_shingles
from lossdev.llm.words import (
    SPACED_LOWER,
    distinct_ngrams,
    offsets,
    ragged_indices,
    split_words,
)

BLOCK_SETS = 128
BLOCK_SHINGLES = 500_000


def jaccard_join(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold, and label the connected components.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle has one shingle.
    A null or blank text has none and matches nothing, not even another blank text. Duplicate rows link to each other.
    A null id is never chosen as a component label. Empty input produces empty output.

    Returns:
        The documents with ``n_shingles``, ``n_links`` (the number of other rows that meet the threshold) and
        ``component_id`` (the smallest ``doc_id`` in the connected component, including the document's own).
    """
    keyed_df = with_doc_key(docs)
    joined_df = keyed_df.join(
        _assign_components(keyed_df, shingle_words, threshold, counting=True), "doc"
    )
    return unpack_row(
        joined_df,
        **{name: F.col(name) for name in ("n_shingles", "component_id", "n_links")},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of :func:`jaccard_join`.

    Blank texts match nothing and are kept. Rows with the same id and text are deduplicated. Links are not counted,
    which avoids comparing all pairs in a large cluster of near-duplicates.
    """
    keyed_df = with_doc_key(docs)
    representatives_df = _assign_components(
        keyed_df, shingle_words, threshold, counting=False
    ).filter("is_first")
    return unpack_row(
        keyed_df.dropDuplicates(["doc"]).join(representatives_df, "doc", "left_semi")
    )


def _assign_components(
    keyed_df: DataFrame, shingle_words: int, threshold: float, counting: bool
) -> DataFrame:
    """Return each document's set size, component and ``is_first`` flag, plus ``n_links`` if ``counting`` is set."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = keyed_df.select(
        "doc",
        to_owner_id(F.col("doc.check")).alias("holder"),
        encode_utf8("row.text").alias("text"),
    )
    with workspace(keyed_df.sparkSession) as stage:
        with workspace(keyed_df.sparkSession) as stage_temp:
            sets_df = stage_temp(
                _build_shingle_sets(
                    texts,
                    stage_temp(count_shared_shingles(texts, shingle_words)),
                    shingle_words,
                    ratio,
                )
            )
            shingles = F.first("shingles", ignorenulls=True).alias("shingles")
            nodes_df = stage(
                links.distinct_nodes(sets_df.filter("size > 0"), "digest", shingles)
            )
            sets_df = stage(sets_df.drop("shingles"))
        summaries_df = _link_equivalent_sets(
            _sort_shingles_by_frequency(nodes_df, ratio, stage), ratio, counting, stage
        )
        components_df = stage(
            links.classes(nodes_df.drop("shingles"), summaries_df, stage)
        )
        assignments_df = skew_aware_join(
            sets_df, components_df, "digest", "doc", weight="copies"
        ).select(
            "doc",
            F.col("size").alias("n_shingles"),
            F.coalesce("first", "doc")["id"].alias("component_id"),
            (F.coalesce("first", "doc") == F.col("doc")).alias("is_first"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return staged(
            (assignments_df if counting else assignments_df.drop("n_links")).distinct()
        )


def _build_shingle_sets(
    texts: DataFrame, shared_counts_df: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Compute the ``size`` and ``digest`` of each document's set, keeping its ``shingles`` if it passes the prefilter."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                rows = batch[: len(chunk)]
                batch = batch[len(chunk) :]
                hashes, _, bounds = distinct_ngrams(
                    split_words(chunk, SPACED_LOWER), shingle_words
                )
                sets, sizes = np.split(hashes.view(np.int64), bounds[1:-1]), np.diff(
                    bounds
                )
                is_pruned = (
                    rows["shared"].to_numpy() * ratio.denominator
                    < sizes * ratio.numerator
                )
                digests = [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ]
                candidate_sets = pa.array(sets, pa.list_(pa.int64()), mask=is_pruned)
                yield pa.record_batch(
                    {
                        "doc": rows["doc"],
                        "size": sizes,
                        "digest": digests,
                        "shingles": candidate_sets,
                    }
                )

    counts_df = texts.groupBy("holder").count().join(shared_counts_df, "holder", "left")
    joined_df = skew_aware_join(texts, counts_df, "holder", "doc").select(
        "doc", "text", F.zeroifnull("shared").alias("shared")
    )
    doc_key_type = texts.schema["doc"].dataType.simpleString()
    return joined_df.mapInArrow(
        shingle_batches,
        f"doc {doc_key_type}, size long, digest binary, shingles array<long>",
    )


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    return F.call_function(
        "div", size * ratio.numerator + ratio.denominator - 1, F.lit(ratio.denominator)
    )


def _sort_shingles_by_frequency(
    nodes_df: DataFrame, ratio: Fraction, stage: Stage
) -> DataFrame:
    """Return each set's shared shingles, rarest first, and the number of them in its ``prefix``.

    Each step shuffles one row per shingle. Steps are staged separately so their shuffle files never coexist on disk.
    """
    postings_df = nodes_df.select("node", F.explode("shingles").alias("shingle"))
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    sizes_df = nodes_df.select(
        "node", "copies", F.size("shingles").cast("long").alias("size")
    )
    prefix_length = (F.size("shingles") - _min_overlap(F.col("size"), ratio) + 1).cast(
        "int"
    )
    with workspace(nodes_df.sparkSession) as stage_temp:
        counts_df = stage_temp(
            postings_df.groupBy("shingle").count().filter("count > 1")
        )
        shared_df = stage_temp(
            skew_aware_join(postings_df, counts_df, "shingle", "node").filter(
                "count IS NOT NULL"
            )
        )
        sets_df = shared_df.groupBy("node").agg(sorted_shingles).join(sizes_df, "node")
        return stage(sets_df.withColumn("prefix", prefix_length).filter("prefix > 0"))


def _link_equivalent_sets(
    sets_df: DataFrame, ratio: Fraction, counting: bool, stage: Stage
) -> DataFrame:
    """Search one set per equivalence class, then propagate its links to the other members and add intra-class links."""
    sets_df = sets_df.withColumn(
        "kind", F.struct("size", F.xxhash64("shingles").alias("shared"))
    )
    common_cols = [F.first(name).alias(name) for name in ("shingles", "size", "prefix")]
    aggs = (
        F.count("*").alias("twins"),
        F.min("node").alias("node"),
        F.sum("copies").alias("copies"),
    )
    classes_df = stage(sets_df.groupBy("kind").agg(*aggs, *common_cols))
    n_blocks = F.least(
        F.ceil(F.greatest(F.col("count") / BLOCK_SETS, F.col("load") / BLOCK_SHINGLES)),
        "count",
    )
    members_df = _assign_prefix_groups(classes_df.drop("kind"), stage)
    search = partial(_search_tile, ratio=ratio, counting=counting)
    links_df = (links.search_tiles if counting else links.connect_tiles)(
        members_df, n_blocks, search, stage
    )

    overlap = F.size("shingles").cast("long")
    are_linked = (
        overlap * ratio.denominator >= (2 * F.col("size") - overlap) * ratio.numerator
    )
    classes_df = classes_df.join(
        links_df.groupBy("node").agg(F.sum("n_links").alias("outside")), "node", "left"
    ).select(
        "kind",
        "twins",
        "outside",
        F.col("node").alias("root"),
        F.when(are_linked, F.col("copies")).alias("inside"),
    )
    equivalent_df = skew_aware_join(
        sets_df.select("kind", "node", "copies"),
        classes_df.filter("twins > 1"),
        "kind",
        "node",
        weight="twins",
    )
    n_propagated = F.when(F.col("node") != F.col("root"), F.col("outside"))
    n_links = F.zeroifnull(n_propagated) + F.zeroifnull(
        F.col("inside") - F.col("copies")
    )
    return links_df.union(
        equivalent_df.filter("outside > 0 OR inside > 0").select(
            "node", "root", n_links
        )
    )


def _assign_prefix_groups(sets_df: DataFrame, stage: Stage) -> DataFrame:
    """Return one row per set and group, with the prefix positions (``places``) assigned to that group.

    A shingle's leader is the lowest-id set with it in its prefix. Its group is the smallest leader of that set's prefix.
    """
    prefixes_df = sets_df.select(
        "node",
        "size",
        F.posexplode(F.slice("shingles", 1, F.col("prefix"))).alias("at", "shingle"),
    )
    leaders_df = with_group_stats(
        prefixes_df, "shingle", "node", F.min("node").alias("leader"), at_least=2
    )
    leaders_df = stage(
        leaders_df.groupBy("node", "size", "leader").agg(
            F.collect_list("at").alias("places")
        )
    )
    leader_groups_df = (
        leaders_df.groupBy("node")
        .agg(F.min("leader").alias("group"))
        .withColumnRenamed("node", "leader")
    )
    assigned_df = skew_aware_join(
        leaders_df,
        leaders_df.groupBy("leader").count().join(leader_groups_df, "leader"),
        "leader",
        "node",
    )
    members_df = stage(
        assigned_df.groupBy("node", "size", "group").agg(
            F.flatten(F.collect_list("places")).alias("places")
        )
    )
    return (
        with_group_stats(members_df, "group", "node", F.sum("size").alias("load"))
        .drop("size")
        .join(sets_df, "node")
    )


def _search_tile(
    tile: pa.Table, search_limits: np.ndarray, ratio: Fraction, counting: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Index a tile's sets and query each one. A link is counted only in the group of its rarest common shingle."""
    shingles = tile["shingles"].combine_chunks()
    sizes = tile["size"].to_numpy()
    lengths = shingles.value_lengths().to_numpy()
    prefix_positions = tile["places"].to_numpy()
    vocabulary, tokens = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    bounds = offsets(lengths)
    n_indexed = search_limits.max()
    index = InvertedIndex(
        tokens[: bounds[n_indexed]],
        ragged_indices(lengths[:n_indexed])[0],
        len(vocabulary),
    )
    matches = [np.empty(0, np.int64)] * len(tile)
    for query in np.flatnonzero(search_limits):
        query_tokens = tokens[bounds[query] : bounds[query + 1]]
        size = int(sizes[query])
        min_overlap = math.ceil(
            max(
                ratio * size,
                ratio / (1 + ratio) * (size + int(sizes[: search_limits[query]].min())),
            )
        )
        records, overlaps = index.search(
            query_tokens, min_overlap, int(search_limits[query])
        )
        records = records[
            overlaps * ratio.denominator
            >= (size + sizes[records] - overlaps) * ratio.numerator
        ]
        if counting:
            in_prefix = index.probe(
                index.list_of[query_tokens[: prefix_positions[query].max() + 1]],
                records,
            )
            records = records[
                in_prefix.any(axis=0)
                & np.isin(in_prefix.argmax(axis=0), prefix_positions[query])
            ]
        matches[query] = records
    return np.repeat(
        np.arange(len(tile)), [len(records) for records in matches]
    ), np.concatenate(matches)
