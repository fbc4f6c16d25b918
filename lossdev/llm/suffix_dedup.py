"""Exact substring deduplication using a distributed merge sort of suffixes.

A window is a substring of the minimum match length. Its anchor is its minimizer, the position with the smallest hash
among its leading bytes. Equal windows have their anchors at the same offset, so only suffixes that start at anchors
need sorting. A piece is the text covered by the windows of one anchor; its core is the part they all share, starting
at the anchor.

1. Count cores by hash. A suffix with a unique core cannot be part of a duplicate and is not shuffled.
2. Each task sorts its remaining suffixes and emits front-coded runs. Only suffixes with equal cores need to be
   compared, so runs are hash-partitioned by core instead of range-partitioned by sampled splitters.
3. Merge the runs with loser trees into a suffix array and its longest common prefix (LCP) array, then extend matches
   to the left.
4. Split hot cores, which have too many suffixes for one task. Identical pieces are already known duplicates. One copy
   of each piece goes through the same steps with denser anchors and longer cores, until the core is the whole window.

Hashes are used only to route suffixes. Every match is verified on the bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lossdev.llm.documents import (
    with_doc_key,
    reading_first,
    slice_texts,
    unpack_row,
    encode_utf8,
)
from lossdev.llm.frames import (
    Stage,
    skew_aware_join,
    staged,
    with_group_stats,
    workspace,
)
from lossdev.llm.string_merge import front_code, merge_runs
from lossdev.llm.words import HASH_MULTIPLIER, offsets, find_run_bounds
from lossdev.session import get_shuffle_partitions

GRAM_BYTES = 8
FRAGMENT_WINDOWS = 1 << 18
HOT_CORE_THRESHOLD = 1024
ANCHOR_DENSITY_FACTOR = 16
BUCKET_BYTES = 8 << 20
BATCH_PIECES = 8192
ANCHORS_SCHEMA = "anchors array<struct<core: long, first: int, anchor: int, end: int>>"
REMAINDER_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, hot_core_threshold: int = HOT_CORE_THRESHOLD
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones. Matches are computed on the original input and never span
    two documents. Null texts are treated as empty, duplicate rows match each other, and null IDs get no special
    handling. Empty input gives empty output.

    Args:
        hot_core_threshold: Maximum suffixes per core that a task compares. Affects the plan, never the result.

    Returns:
        The documents with ``removed``, the maximal spans as byte offsets [``start``, ``end``), and ``kept``, the
        remaining UTF-8 bytes. A span may split a character, so decode ``kept`` with ``make_valid_utf8``.
    """
    if min_bytes < 1 or hot_core_threshold < 1:
        raise ValueError("min_bytes and crowd must be positive")
    keyed_docs = with_doc_key(docs)
    with workspace(docs.sparkSession) as stage:
        spans = reduce(
            DataFrame.unionByName,
            _find_duplicate_spans(
                _split_into_fragments(keyed_docs, min_bytes),
                min_bytes,
                hot_core_threshold,
                stage,
            ),
        )
        spans = staged(
            spans.groupBy("doc").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )
    remainder = F.arrow_udf(_iter_remainders, from_arrow_type(REMAINDER_TYPE))(
        encode_utf8("row.text"), "spans"
    )
    rows = keyed_docs.join(spans, "doc", "left").withColumn("rest", remainder)
    return unpack_row(rows, kept=F.col("rest.kept"), removed=F.col("rest.removed"))


def _split_into_fragments(keyed_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping fragments of bounded size, so that each window lies in exactly one fragment."""
    texts = keyed_docs.select("doc", encode_utf8("row.text").alias("data")).filter(
        F.length("data") >= min_bytes
    )
    starts = F.sequence(F.lit(0), F.length("data") - min_bytes, F.lit(FRAGMENT_WINDOWS))
    data = F.substring("data", F.col("start") + 1, FRAGMENT_WINDOWS + min_bytes - 1)
    return texts.withColumn("start", F.explode(starts)).select(
        "doc", "start", data.alias("data")
    )


def _find_duplicate_spans(
    fragments: DataFrame, min_bytes: int, hot_core_threshold: int, stage: Stage
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the duplicate windows."""
    anchor_range = max(1, min(min_bytes * 5 // 8, min_bytes - GRAM_BYTES + 1))
    while True:
        pieces = stage(
            _extract_candidate_pieces(fragments, min_bytes, anchor_range, stage)
        )
        yield _sort_and_match(
            pieces.filter(F.col("count") <= hot_core_threshold),
            min_bytes,
            min_bytes - anchor_range + 1,
        )
        hot_pieces = pieces.filter(F.col("count") > hot_core_threshold).select(
            "doc", "start", "data"
        )
        if hot_pieces.count() == 0:
            return
        first_occurrence = F.min(F.struct("doc", "start")).alias("first")
        distinct_pieces = stage(
            hot_pieces.groupBy("data").agg(
                F.count("*").alias("count"), first_occurrence
            )
        )
        counted_pieces = skew_aware_join(
            hot_pieces,
            distinct_pieces.drop("first").filter("count > 1"),
            "data",
            F.struct("doc", "start"),
        )
        yield counted_pieces.filter("count > 1").select(
            "doc", "start", (F.col("start") + F.length("data")).alias("end")
        )
        if anchor_range == 1:
            return
        fragments = distinct_pieces.select("first.*", "data")
        anchor_range = max(1, anchor_range // ANCHOR_DENSITY_FACTOR)


def _find_anchors(
    texts: list[bytes], min_bytes: int, anchor_range: int
) -> dict[str, pa.Array]:
    """Return each text's anchors with their core hashes and piece boundaries."""
    anchors_per_text = []
    for text in texts:
        extents = _find_minimizers(text, min_bytes, anchor_range)
        core_hashes = [
            xxhash.xxh3_64_intdigest(text[pos : pos + min_bytes - anchor_range + 1])
            for pos in extents[1].tolist()
        ]
        anchors_per_text.append(
            _prune_periodic_anchors(
                text,
                np.vstack([np.array(core_hashes, np.uint64).view(np.int64), extents]),
                min_bytes,
            )
        )
    core_hashes, *extents = np.concatenate(anchors_per_text, axis=1)
    flat_anchors = pa.StructArray.from_arrays(
        [core_hashes, *np.int32(extents)], ["core", "first", "anchor", "end"]
    )
    return {
        "anchors": pa.ListArray.from_arrays(
            offsets([anchors.shape[1] for anchors in anchors_per_text]), flat_anchors
        )
    }


def _find_minimizers(text: bytes, min_bytes: int, anchor_range: int) -> np.ndarray:
    """Return three rows: piece starts, anchors (within each window's first ``anchor_range`` bytes) and piece ends."""
    n_grams = len(text) - min_bytes + anchor_range
    grams = np.ndarray(n_grams, "<u8", text + bytes(GRAM_BYTES), strides=(1,))
    minima = ((grams * np.uint64(HASH_MULTIPLIER)) >> 32 << 32) | np.arange(
        n_grams, dtype=np.uint64
    )
    width = 1
    while step := min(width, anchor_range - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    run_bounds = find_run_bounds(minima)
    return np.stack(
        [
            run_bounds[:-1],
            minima[run_bounds[:-1]].astype(np.uint32),
            run_bounds[1:] + min_bytes - 1,
        ]
    )


def _prune_periodic_anchors(
    text: bytes, anchors: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Drop anchors whose piece is covered by two identical pieces. Periodic text repeats a piece once per period."""
    core_hashes, starts, _, ends = anchors
    is_duplicate = np.zeros(len(core_hashes) + 1, bool)
    for i in np.flatnonzero(
        (core_hashes[1:] == core_hashes[:-1]) & (np.diff(starts // min_bytes) == 0)
    ).tolist():
        is_duplicate[i + 1] = (
            text[starts[i] : ends[i]] == text[starts[i + 1] : ends[i + 1]]
        )
    return anchors[:, ~(is_duplicate[:-1] & is_duplicate[1:])]


def _extract_candidate_pieces(
    fragments: DataFrame, min_bytes: int, anchor_range: int, stage: Stage
) -> DataFrame:
    """Return pieces whose core occurs more than once, with the core's ``count`` and the anchor offset as ``lead``."""

    @reading_first
    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor_arrays = [
                _find_anchors(texts, min_bytes, anchor_range)["anchors"]
                for texts in slice_texts(batch["data"])
            ]
            yield batch.select(["doc", "start"]).append_column(
                "anchors", pa.concat_arrays(anchor_arrays)
            )

    @reading_first
    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["data"].to_pylist()
            candidates = pa.Table.from_struct_array(batch["wanted"].flatten())
            for chunk in candidates.append_column(
                "row", batch["wanted"].value_parent_indices()
            ).to_batches(BATCH_PIECES):
                rows, start, anchor, end = (
                    chunk[name].to_numpy() for name in ("row", "first", "anchor", "end")
                )
                data = [
                    texts[row][low:high]
                    for row, low, high in zip(
                        rows.tolist(), start.tolist(), end.tolist()
                    )
                ]
                location_cols = {
                    "doc": batch["doc"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + start,
                }
                piece_cols = {
                    "lead": anchor - start,
                    "core": chunk["core"],
                    "count": chunk["count"],
                    "data": data,
                }
                yield pa.record_batch(location_cols | piece_cols)

    doc_type = fragments.schema["doc"].dataType.simpleString()
    fragment_anchors = fragments.mapInArrow(
        find_anchors, f"doc {doc_type}, start int, {ANCHORS_SCHEMA}"
    )
    anchors = stage(fragment_anchors.select("doc", "start", F.inline_outer("anchors")))
    duplicate_cores = with_group_stats(
        anchors, "core", F.struct("doc", "start", "anchor"), at_least=2
    )
    candidates = F.sort_array(
        F.collect_set(F.struct("first", "anchor", "end", "core", "count"))
    ).alias("wanted")
    return fragments.join(
        duplicate_cores.groupBy("doc", "start").agg(candidates), ["doc", "start"]
    ).mapInArrow(
        extract_pieces,
        f"doc {doc_type}, start int, lead int, core long, count long, data binary",
    )


def _sort_and_match(pieces: DataFrame, min_bytes: int, core_bytes: int) -> DataFrame:
    """Sort the pieces' suffixes and return the span of each piece covered by matches of at least ``min_bytes``."""

    @reading_first
    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids, suffixes = batch["bucket"].to_numpy(), batch["suffix"].to_numpy(
                zero_copy_only=False
            )
            run_bounds = find_run_bounds(bucket_ids)
            run_lcps, tails = zip(
                *(
                    front_code(suffixes[start:end])
                    for start, end in pairwise(run_bounds)
                )
            )
            encoded_cols = {
                "shared": pa.array(run_lcps, pa.list_(pa.int32())),
                "tails": tails,
            }
            origins = pa.ListArray.from_arrays(run_bounds, batch["origin"])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[run_bounds[:-1]],
                    **encoded_cols,
                    "origins": origins,
                }
            )

    def merge_and_match(runs: pa.Table) -> pa.Table:
        run_lcps, tails, origins = (
            runs[name].combine_chunks() for name in ("shared", "tails", "origins")
        )
        docs, anchors, prefixes = origins.flatten().flatten()
        bounds = run_lcps.offsets.to_pylist()
        tails = tails.flatten().to_numpy(zero_copy_only=False)
        merged = merge_runs(run_lcps.flatten().to_numpy().tolist(), tails, bounds)
        order, lcps = np.array([(index, lcp) for index, lcp, _ in merged]).T
        reversed_prefixes = [
            prefix[::-1]
            for prefix in prefixes.take(order).to_numpy(zero_copy_only=False)
        ]
        core_groups = pairwise(
            [*np.flatnonzero(lcps < core_bytes).tolist(), len(order)]
        )
        extents = [
            _match_extents(reversed_prefixes[start:end], lcps[start:end], min_bytes)
            for start, end in core_groups
        ]
        (left, right), anchors = (
            np.concatenate(extents, axis=1).astype(np.int32),
            anchors.to_numpy()[order],
        )
        return pa.table(
            {"doc": docs.take(order), "start": anchors - left, "end": anchors + right}
        ).filter(right > 0)

    n_buckets = max(
        2 * get_shuffle_partitions(pieces.sparkSession),
        pieces.count() * 2 * min_bytes // BUCKET_BYTES,
    )
    prefix = F.substring("data", 1, F.col("lead")).alias("lead")
    suffixes = pieces.select(
        F.pmod("core", F.lit(n_buckets)).cast("int").alias("bucket"),
        F.substring("data", F.col("lead") + 1, min_bytes).alias("suffix"),
        F.struct("doc", (F.col("start") + F.col("lead")).alias("anchor"), prefix).alias(
            "origin"
        ),
    )
    doc_type = pieces.schema["doc"].dataType.simpleString()
    origin_type = suffixes.schema["origin"].dataType.simpleString()
    runs = suffixes.sortWithinPartitions("bucket", "suffix").mapInArrow(
        encode_runs,
        f"bucket int, shared array<int>, tails array<binary>, origins array<{origin_type}>",
    )
    return runs.groupBy("bucket").applyInArrow(
        merge_and_match, f"doc {doc_type}, start int, end int"
    )


def _match_extents(
    reversed_prefixes: list[bytes], lcps: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return how far matches of at least ``min_bytes`` extend left and right of each anchor of one core.

    In suffix order, ``reversed_prefixes`` holds the reversed bytes before each anchor and ``lcps`` holds the LCP length
    with the previous suffix.
    """
    if len(set(reversed_prefixes)) == 1:
        # All prefixes are identical, so each suffix's longest match is with an adjacent suffix.
        adjacent_lcps = lcps[1:].tolist()
        right = np.maximum([0, *adjacent_lcps], [*adjacent_lcps, 0])
        return np.array([np.full(len(right), len(reversed_prefixes[0])), right]) * (
            right + len(reversed_prefixes[0]) >= min_bytes
        )
    ranks = np.argsort(
        sorted(range(len(reversed_prefixes)), key=reversed_prefixes.__getitem__)
    )
    left = _pairwise_lcp(np.array(front_code(sorted(reversed_prefixes))[0]))[ranks][
        :, ranks
    ]
    extents = np.stack([left, _pairwise_lcp(lcps)])
    return (extents * (extents.sum(axis=0) >= min_bytes)).max(axis=2)


def _pairwise_lcp(lcps: np.ndarray) -> np.ndarray:
    """Compute the pairwise LCP matrix of sorted strings as range minima over their LCP array. The diagonal is zero."""
    upper_mask = np.arange(len(lcps))[:, None] < np.arange(len(lcps))
    upper = (
        np.minimum.accumulate(np.where(upper_mask, lcps, lcps.max()), axis=1)
        * upper_mask
    )
    return upper + upper.T


def _iter_remainders(
    columns: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    @reading_first
    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"rest": _remove_spans(batch["text"], batch["spans"])}
            )

    for result in remove_batch_spans(
        pa.record_batch({"text": texts, "spans": spans}) for texts, spans in columns
    ):
        yield result["rest"]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    starts, ends = (column.to_numpy().tolist() for column in spans.flatten().flatten())
    bounds = offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    remainders = []
    for text, (low, high) in zip(texts.to_pylist(), pairwise(bounds)):
        merged_spans = []
        for start, end in sorted(zip(starts[low:high], ends[low:high])):
            if merged_spans and start <= merged_spans[-1][1]:
                start = merged_spans[-1][0]
                end = max(end, merged_spans.pop()[1])
            merged_spans.append((start, end))
        gaps = pairwise([(0, 0), *merged_spans, (len(text), len(text))])
        remainders.append(
            (
                b"".join(
                    text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
                ),
                merged_spans,
            )
        )
    return pa.array(remainders, REMAINDER_TYPE)
