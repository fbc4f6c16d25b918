"""Detect benchmark contamination in documents using word-level multi-pattern matching (Wu and Manber, 1994).

A shift table maps the block of words at the end of the search window to the distance the window can advance without
missing a match. When the shift is zero, the block's hash selects a bucket of candidate patterns, which are verified
against the text. Each task advances many windows at once, one per chunk of a batch of texts.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import pack_row, apply_text_udf, unpack_row, encode_utf8
from lossdev.llm.frames import skew_aware_join, staged, workspace
from lossdev.llm.words import (
    ALPHANUMERIC_LOWER,
    HASH_MULTIPLIER,
    Words,
    ragged_indices,
    find_run_bounds,
    split_words,
)

BLOCK_WORDS = 3
CHUNK_WORDS = 256
MATCHES_SCHEMA = (
    "n_words long, spans array<struct<first: long, last: long>>, items array<string>"
)


class PatternTable:
    """Shift and hash tables for patterns of similar length. The window width is the shortest pattern length."""

    def __init__(
        self, source: Words, starts: np.ndarray, lengths: np.ndarray, items: np.ndarray
    ):
        self.source = source
        self.width = int(lengths.min())
        self.block = min(BLOCK_WORDS, (self.width + 1) // 2)
        self.spare_bits = 64 - max(12, (len(source.hashes) * 8).bit_length())
        self.shifts = np.full(
            1 << 64 - self.spare_bits, min(self.width - self.block + 1, 255), np.uint8
        )
        for shift in reversed(range(self.shifts[0])):
            self.shifts[
                self._suffix_hashes(source, starts - shift) >> self.spare_bits
            ] = shift

        # Bucket patterns by suffix hash. Duplicates collapse into one entry that lists all their benchmark items.
        content_hashes = lengths.astype(np.uint64)
        for offset in range(lengths.max()):
            content_hashes = (
                content_hashes * np.uint64(HASH_MULTIPLIER)
                + source.hashes[starts + np.minimum(offset, lengths - 1)]
            )
        suffixes = self._suffix_hashes(source, starts)
        order = np.lexsort([content_hashes, suffixes])
        self.items = items[order]
        self.item_bounds = find_run_bounds(suffixes[order], content_hashes[order])
        unique_indices = order[self.item_bounds[:-1]]
        self.suffixes = suffixes[unique_indices]
        self.starts = starts[unique_indices]
        self.lengths = lengths[unique_indices]

    def _suffix_hashes(self, words: Words, window_starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(self.width - self.block, self.width):
            hashes = (
                hashes * np.uint64(HASH_MULTIPLIER)
                + words.hashes[window_starts + offset]
            )
        return hashes

    def _stops(self, words: Words) -> np.ndarray:
        """Return the candidate window positions, where the shift table gives a shift of zero."""
        n_windows = len(words.hashes) - self.width + 1
        window_starts = np.arange(0, n_windows, CHUNK_WORDS)
        chunk_ends = np.minimum(window_starts + CHUNK_WORDS, n_windows)
        candidates = [window_starts[:0]]
        while len(window_starts):
            shifts = self.shifts[
                self._suffix_hashes(words, window_starts) >> self.spare_bits
            ]
            candidates.append(window_starts[shifts == 0])
            window_starts = window_starts + np.maximum(shifts, 1)
            in_bounds = window_starts < chunk_ends
            window_starts = window_starts[in_bounds]
            chunk_ends = chunk_ends[in_bounds]
        return np.concatenate(candidates)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, list[int]]]:
        """Yield the text index, start position, length and benchmark item indices of each pattern match."""
        candidates = self._stops(words)
        suffixes = self._suffix_hashes(words, candidates)
        entries = np.searchsorted(self.suffixes, suffixes)
        bucket_ends = np.searchsorted(self.suffixes, suffixes, "right")
        while (has_entries := entries < bucket_ends).any():
            candidates = candidates[has_entries]
            entries = entries[has_entries]
            bucket_ends = bucket_ends[has_entries]
            text_indices = np.searchsorted(words.bounds, candidates, "right") - 1
            lengths = self.lengths[entries]
            passes_prefilter = (
                words.hashes[candidates] == self.source.hashes[self.starts[entries]]
            )
            passes_prefilter &= candidates + lengths <= words.bounds[text_indices + 1]
            for text_idx, start, length, entry in np.stack(
                [text_indices, candidates, lengths, entries], axis=1
            )[passes_prefilter].tolist():
                if words.spelling(start, length) == self.source.spelling(
                    self.starts[entry], length
                ):
                    yield text_idx, start, length, self.items[
                        self.item_bounds[entry] : self.item_bounds[entry + 1]
                    ].tolist()
            entries = entries + 1


class BenchmarkMatcher:
    """Match texts against benchmark n-grams. Short items use separate tables so the others keep large shifts."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], window_words: int
    ):
        words = split_words(texts, ALPHANUMERIC_LOWER)
        word_counts = np.diff(words.bounds)
        items, offsets = ragged_indices(
            np.maximum(word_counts - window_words + 1, word_counts > 0)
        )
        starts = words.bounds[items] + offsets
        lengths = np.minimum(word_counts, window_words)[items]
        length_buckets = np.where(
            lengths == window_words, -1, np.log2(lengths).astype(int)
        )
        bucket_masks = [
            length_buckets == bucket for bucket in np.unique(length_buckets)
        ]
        self.tables = [
            PatternTable(words, starts[mask], lengths[mask], items[mask])
            for mask in bucket_masks
        ]
        self.item_ids = item_ids

    def scan(self, texts: list[bytes]) -> dict[str, Sequence]:
        words = split_words(texts, ALPHANUMERIC_LOWER)
        hit_mask = np.zeros(len(words.hashes), bool)
        matched_items = [set() for _ in texts]
        for table in self.tables:
            for text_idx, start, length, items in table.occurrences(words):
                hit_mask[start : start + length] = True
                matched_items[text_idx].update(items)
        spans = [
            (
                _hits_to_spans(hit_mask[words.bounds[i] : words.bounds[i + 1]])
                if matched_items[i]
                else []
            )
            for i in range(len(texts))
        ]
        item_ids = [[self.item_ids[item] for item in items] for items in matched_items]
        return {"n_words": np.diff(words.bounds), "spans": spans, "items": item_ids}


def _hits_to_spans(hit_mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False)).tolist()
    return [(start, end - 1) for start, end in zip(edges[::2], edges[1::2])]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 13,
    threshold_pct: int = 5,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Measure each document's overlap with the ``text`` of benchmark items, identified by ``item_id``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pattern is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. Null and blank texts have no words or
    patterns. Rows are evaluated independently, so duplicates get the same result. Items that share an ID count once;
    an item with a null ID can match but is not listed. An empty benchmark matches nothing, and empty input returns
    no rows.

    Args:
        threshold_pct: Minimum percentage of matched words for a document to be flagged as contaminated. At least
            one match is always required.
        part_bytes: Approximate bytes of benchmark text to broadcast per shard. Each additional shard requires
            another pass over the documents, from which only the matches are stored.

    Returns:
        The documents with ``n_words``, ``hit_words`` (sorted zero-based positions of the words covered by any
        match), ``item_ids`` (sorted as strings) and ``contaminated``.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.length("text") + F.length(encode_utf8("item_id")))
        ).first()[0]
        or 0
    )
    n_shards = max(1, math.ceil(total_bytes / part_bytes))
    first_shard, *remaining_shards = (
        items_df.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == i)
        for i in range(n_shards)
    )
    df = pack_row(docs_df).withColumn(
        "found", F.array(_scan_for_matches(first_shard, window_words))
    )
    if remaining_shards:
        df = _append_matches(df, remaining_shards, window_words)
    positions = F.flatten(
        F.transform(
            F.flatten("found.spans"),
            lambda span: F.sequence(span["first"], span["last"]),
        )
    )
    n_words = F.col("found")[0]["n_words"]
    hit_words = F.sort_array(F.array_distinct(positions))
    return unpack_row(
        df,
        n_words=n_words,
        hit_words=hit_words,
        item_ids=F.sort_array(
            F.array_distinct(F.array_compact(F.flatten("found.items")))
        ),
        contaminated=F.size(hit_words).cast("long") * 100
        >= F.greatest(n_words * threshold_pct, F.lit(1)),
    )


def _append_matches(
    df: DataFrame, shards: Sequence[DataFrame], window_words: int
) -> DataFrame:
    """Append each shard's matches to ``found``. Matches are keyed by text digest and joined back only once."""
    df = df.withColumn("digest", F.unhex(F.sha2(encode_utf8("row.text"), 256)))

    def scan_shard(items: DataFrame) -> DataFrame:
        scanned_df = df.select(
            "digest", _scan_for_matches(items, window_words).alias("hits")
        )
        return scanned_df.filter(F.size("hits.spans") > 0).dropDuplicates(["digest"])

    with workspace(df.sparkSession) as stage:
        hits_df = reduce(
            DataFrame.union, [stage(scan_shard(shard)) for shard in shards]
        )
        hits_df = hits_df.groupBy("digest").agg(F.collect_list("hits").alias("hits"))
        # Include duplicate texts with no matches, since the join only mitigates skew for hot keys in the lookup table.
        lookup_df = df.groupBy("digest").count().join(hits_df, "digest", "left")
        lookup_df = staged(lookup_df.filter("count > 1 OR hits IS NOT NULL"))
    df = skew_aware_join(df, lookup_df, "digest", F.spark_partition_id())
    return df.withColumn("found", F.concat("found", F.coalesce("hits", F.array())))


def _scan_for_matches(items: DataFrame, window_words: int) -> Column:
    rows = items.collect()
    matcher = BenchmarkMatcher(
        [row.item_id for row in rows], [bytes(row.text) for row in rows], window_words
    )
    broadcast_matcher = items.sparkSession.sparkContext.broadcast(
        _PickleByValue(matcher)
    )
    return apply_text_udf(
        lambda texts: broadcast_matcher.value.scan(texts), MATCHES_SCHEMA, "row.text"
    )


class _PickleByValue:
    """Serialise a broadcast value with its class definitions, which standard pickle stores only by reference."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self.pickled,)
