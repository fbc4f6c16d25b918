"""SimHash fingerprints (Charikar, 2002) and Hamming radius search (Manku, Jain and Das Sarma, 2007)."""

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm import links
from lossdev.llm.documents import with_doc_key, pack_row, apply_text_udf, unpack_row
from lossdev.llm.frames import (
    Stage,
    skew_aware_join,
    staged,
    with_group_stats,
    workspace,
)
from lossdev.llm.jaccard_join import jaccard_join
from lossdev.llm.words import (
    SPACED_LOWER,
    distinct_ngrams,
    mix64,
    ragged_indices,
    find_run_bounds,
    split_words,
)
from lossdev.session import get_shuffle_partitions

FINGERPRINT_BITS = 64
WEIGHT_STEPS = 16
BLOCK_FINGERPRINTS = 512
# With only 64 bits, a radius that covers all near-duplicates of a text also matches many unrelated texts.
WIDE_BITS = 256
FALSE_NEGATIVE_RATE = 1e-6
# Wide fingerprint search: maximum shingles per blocking key, maximum block size to scan, and target rows per scan.
KEY_SHINGLES = 3
BLOCK_WIDE_FINGERPRINTS = 256
SCAN_FINGERPRINTS = 100_000
BITMAP_WORDS = 1 << 20
# Lookup table of per-bit votes for each byte value: +1 if the bit is set, -1 otherwise.
BYTE_VOTES = (
    2.0
    * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    - 1
)


def fingerprint(text: Column | str, term_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a whole text.

    A term is ``term_words`` consecutive words, or all words of a shorter text, with A-Z lower-cased. Each term has
    weight 1 + ln(occurrences), added where its hash has a set bit and subtracted elsewhere. Ties give a 0 bit, so null
    and blank texts have fingerprint 0. The result depends only on the text.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, term_words=term_words), "fingerprint long", text
    )["fingerprint"]


def _compute_fingerprints(texts: list[bytes], term_words: int) -> dict[str, np.ndarray]:
    hashes, occurrences, bounds = distinct_ngrams(
        split_words(texts, SPACED_LOWER), term_words
    )
    weights = np.round(WEIGHT_STEPS * (1 + np.log(occurrences)))
    return {"fingerprint": _weighted_sign_bits(hashes, weights, bounds)}


def _compute_wide_fingerprints(
    texts: list[bytes], shingle_words: int, threshold: float
) -> dict[str, Sequence]:
    """Compute each text's distinct shingle count, blocking keys and unweighted wide fingerprint."""
    hashes, _, bounds = distinct_ngrams(split_words(texts, SPACED_LOWER), shingle_words)
    parts = [
        _weighted_sign_bits(mix64(hashes + np.uint64(seed)), None, bounds)
        for seed in range(WIDE_BITS // FINGERPRINT_BITS)
    ]
    bits = [row.tobytes() for row in np.column_stack(parts)]
    return {
        "size": np.diff(bounds),
        "keys": list(
            _minhash_block_keys(hashes, bounds, *choose_lsh_params(threshold))
        ),
        "bits": bits,
    }


def _minhash_block_keys(
    hashes: np.ndarray, bounds: np.ndarray, n_tables: int, shingles_per_key: int
) -> np.ndarray:
    """Compute each set's blocking key per LSH table by hashing its MinHash values under that table's permutations."""
    nonempty = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(bounds) - 1, n_tables), np.uint64)
    # Multiplying by an odd number permutes the odd 32-bit integers, which gives the next MinHash permutation.
    ranks = hashes.astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(1, n_tables * shingles_per_key + 1)).astype(np.uint32) | 1
    )
    for (table, _), multiplier in np.ndenumerate(multipliers.reshape(n_tables, -1)):
        ranks *= multiplier
        keys[nonempty, table] = mix64(
            keys[nonempty, table] + np.minimum.reduceat(ranks, bounds[nonempty])
        )
    return keys.view(np.int64)


def _weighted_sign_bits(
    hashes: np.ndarray, weights: np.ndarray | None, bounds: np.ndarray
) -> np.ndarray:
    """Sum votes by byte value, then by bit, and pack the signs. Integer weights keep the sums exact in any order."""
    n_texts = len(bounds) - 1
    row_offsets = np.repeat(np.arange(n_texts) * 256, np.diff(bounds))
    votes = [
        np.bincount(row_offsets + byte_values, weights, 256 * n_texts).reshape(-1, 256)
        @ BYTE_VOTES
        for byte_values in hashes.astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return np.packbits(np.hstack(votes) > 0, bitorder="little").view("<i8")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_hamming_neighbours(
    docs: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Link all documents whose ``fingerprint`` differs in at most ``radius`` bits, with no false negatives.

    Fingerprints are split into ``n_blocks`` blocks, and neighbours match on at least ``n_blocks - radius`` of them. Each
    such combination gets a table, keyed on those blocks as if they were permuted to the front. More blocks mean more
    tables with longer keys: the default's 20 keys of about 32 bits suit a billion fingerprints, and 8 blocks a hundred
    billion. Such a small radius finds mostly exact duplicates; :func:`find_near_duplicates` also finds edited copies.

    Duplicate rows link to each other, null fingerprints never match, and null IDs are never used as a ``class_id``.
    Empty input gives empty output. The input is read twice, so it is best to persist the fingerprints first.

    Returns:
        The documents with ``n_links`` and ``class_id``, the minimum ``doc_id`` in their connected component.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError("0 <= radius < blocks <= 64 must hold")
    block_bounds = [
        1 << FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)
    ]
    block_combinations = combinations(
        [high - low for low, high in pairwise(block_bounds)], n_blocks - radius
    )
    masks = np.array(
        [sum(block_masks) for block_masks in block_combinations], np.uint64
    ).view(np.int64)
    fingerprints = docs.select(F.col("doc_id").alias("doc"), "fingerprint").filter(
        "fingerprint IS NOT NULL"
    )
    with workspace(docs.sparkSession) as stage:
        nodes = stage(links.distinct_nodes(fingerprints, "fingerprint"))
        tables = nodes.select(
            "node",
            "copies",
            "fingerprint",
            F.posexplode(F.lit(masks)).alias("table", "mask"),
        )
        key = F.struct(
            "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
        )
        members = with_group_stats(
            tables.withColumn("group", key).drop("mask"), "group", "node", at_least=2
        )
        compare = partial(_search_tile, masks=masks, radius=radius)
        summaries = links.search_tiles(
            members, F.ceil(F.col("count") / BLOCK_FINGERPRINTS), compare, stage
        )
        components = staged(links.classes(nodes, summaries, stage))
    rows = pack_row(docs).withColumn("fingerprint", F.col("row.fingerprint"))
    rows = skew_aware_join(
        rows, components, "fingerprint", "row.doc_id", weight="copies"
    )
    return unpack_row(
        rows,
        class_id=F.coalesce("first", "row.doc_id"),
        n_links=F.zeroifnull("n_links"),
    )


def _search_tile(
    tile: pa.Table, scan_limits: np.ndarray, masks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the neighbour pairs in a tile, excluding pairs already matched in an earlier table."""
    fingerprints = tile["fingerprint"].to_numpy()
    diff_bits = fingerprints[:, None] ^ fingerprints[: scan_limits.max()]
    within_radius = np.bitwise_count(diff_bits.view(np.uint64)) <= radius
    left, right = np.nonzero(
        within_radius & (np.arange(scan_limits.max()) < scan_limits[:, None])
    )
    is_first_match = (
        diff_bits[left, right][:, None] & masks[: tile["table"][0].as_py()]
    ).all(axis=1)
    return left[is_first_match], right[is_first_match]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Link documents whose shingle sets meet a Jaccard threshold, using SimHash candidates verified on their texts.

    A document is a candidate if another of compatible size has a wide fingerprint within the radius given by
    :func:`choose_hamming_radius`. At that radius, blocking on fingerprint bits would prune almost nothing, so the LSH
    tables from :func:`choose_lsh_params` are keyed on MinHash values (Broder, 1997). All members of a block too large
    to scan become candidates, which keeps the search linear in the number of documents. Candidates then go through an
    exact Jaccard join, so no link is below the threshold.

    Duplicate rows link to each other, null or blank texts never match, and null IDs are never used as a ``class_id``.
    Empty input gives empty output. The input is read three times.

    Returns:
        The documents with ``n_links`` and ``class_id``, the minimum ``doc_id`` in their connected component.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    keyed_docs = with_doc_key(docs)
    with workspace(docs.sparkSession) as stage:
        candidates = _filter_by_bitmap(
            keyed_docs, _find_candidates(keyed_docs, shingle_words, threshold, stage)
        )
        verified = jaccard_join(
            stage(candidates.select("row.doc_id", "row.text")), shingle_words, threshold
        )
        components = staged(
            with_doc_key(verified)
            .select("doc", "row.component_id", "row.n_links")
            .distinct()
        )
    rows = keyed_docs.join(components, "doc", "left")
    return unpack_row(
        rows,
        class_id=F.coalesce("component_id", "row.doc_id"),
        n_links=F.zeroifnull("n_links"),
    )


def choose_hamming_radius(threshold: float) -> int:
    """Return the smallest wide fingerprint radius that meets FALSE_NEGATIVE_RATE at this Jaccard similarity.

    The sets' cosine similarity is at least 2t / (1 + t), and each bit differs with a probability of about angle / pi.
    """
    flip_prob = math.acos(2 * threshold / (1 + threshold)) / math.pi
    pmf = [
        math.comb(WIDE_BITS, n) * flip_prob**n * (1 - flip_prob) ** (WIDE_BITS - n)
        for n in range(WIDE_BITS + 1)
    ]
    return next(
        radius
        for radius in range(WIDE_BITS + 1)
        if sum(pmf[radius + 1 :]) <= FALSE_NEGATIVE_RATE
    )


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of LSH tables and shingles per key that meet FALSE_NEGATIVE_RATE at this Jaccard similarity.

    The MinHash collision probability equals the similarity. Lower thresholds use shorter keys to limit the table count.
    """
    shingles_per_key = math.ceil(KEY_SHINGLES * threshold)
    miss_prob = max(1 - threshold**shingles_per_key, FALSE_NEGATIVE_RATE)
    return math.ceil(math.log(FALSE_NEGATIVE_RATE, miss_prob)), shingles_per_key


def _find_candidates(
    keyed_docs: DataFrame, shingle_words: int, threshold: float, stage: Stage
) -> DataFrame:
    """Return each ``doc`` that has a neighbour in one of its blocks or belongs to an oversized block."""
    hash_texts = partial(
        _compute_wide_fingerprints, shingle_words=shingle_words, threshold=threshold
    )
    radius = choose_hamming_radius(threshold)
    hashed_docs = keyed_docs.select(
        "doc",
        apply_text_udf(
            hash_texts, "size long, keys array<long>, bits binary", "row.text"
        ).alias("print"),
    )
    with workspace(keyed_docs.sparkSession) as stage_temp:
        fingerprints = stage_temp(
            hashed_docs.select(
                "doc", "print.*", F.monotonically_increasing_id().alias("node")
            )
        )
        block_keys = fingerprints.filter("size > 0").select(
            "node", F.explode("keys").alias("key")
        )
        members = stage_temp(with_group_stats(block_keys, "key", "node", at_least=2))
        is_oversized = F.col("count") > BLOCK_WIDE_FINGERPRINTS
        n_scans = max(
            get_shuffle_partitions(keyed_docs.sparkSession),
            members.count() // SCAN_FINGERPRINTS,
        )
        blocks = (
            members.filter(~is_oversized)
            .drop("count")
            .join(fingerprints.select("node", "size", "bits"), "node")
        )
        scan_groups = blocks.withColumn("scan", F.pmod("key", F.lit(n_scans))).groupBy(
            "scan"
        )
        matched_nodes = scan_groups.applyInArrow(
            lambda rows: _scan_blocks(rows, radius, threshold), "node long"
        )
        candidate_nodes = matched_nodes.union(
            members.filter(is_oversized).select("node")
        ).distinct()
        return stage(fingerprints.join(candidate_nodes, "node").select("doc"))


def _filter_by_bitmap(keyed_docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Filter to ``chosen`` with a bounded broadcast bitmap to avoid shuffling text. May return false positives."""
    word_index = F.pmod(F.shiftright("doc.check", 6), F.lit(BITMAP_WORDS))
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("doc.check").bitwiseAND(63).cast("int"),
    )
    bitmap = chosen.groupBy(word_index.alias("word")).agg(F.bit_or(bit).alias("mask"))
    return (
        keyed_docs.withColumn("word", word_index)
        .join(F.broadcast(bitmap), "word")
        .filter(F.col("mask").bitwiseAND(bit) != 0)
    )


def _scan_blocks(blocks: pa.Table, radius: int, threshold: float) -> pa.Table:
    """Return nodes with a neighbour in their block. The vectorised circular scan stops at each node's first match."""
    blocks = blocks.sort_by("key")
    sizes = blocks["size"].to_numpy()
    bounds = find_run_bounds(blocks["key"].to_numpy())
    fingerprints = np.frombuffer(
        b"".join(blocks["bits"].to_pylist()), np.uint64
    ).reshape(len(blocks), -1)
    counts = np.diff(bounds)
    min_sizes = np.floor(sizes * threshold)
    block_ids, positions = ragged_indices(counts)
    rows = np.arange(len(blocks))
    has_match = np.zeros(len(blocks), bool)
    for step in range(1, counts.max()):
        rows = rows[~has_match[rows] & (counts[block_ids[rows]] > step)]
        other_rows = (
            bounds[block_ids[rows]] + (positions[rows] + step) % counts[block_ids[rows]]
        )
        size_compatible = (sizes[rows] >= min_sizes[other_rows]) & (
            sizes[other_rows] >= min_sizes[rows]
        )
        has_match[rows] = size_compatible & (
            np.bitwise_count(fingerprints[rows] ^ fingerprints[other_rows]).sum(axis=1)
            <= radius
        )
    return blocks.select(["node"]).filter(has_match)
