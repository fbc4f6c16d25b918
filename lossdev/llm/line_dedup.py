"""Corpus-wide deduplication of lines, by exact match or within an edit distance.

Two lines are within k edits only if deleting at most k units from each leaves the same variant (Bocek, Hunt and
Stiller, 2007). Every variant is hashed into a join key. A key also encodes the gaps at which the two lines substitute
one unit for another, so all lines sharing a key have the same distance bound, and each is paired only with the
earliest of them instead of with all. The edit distance of every candidate pair is then verified on the original lines.

Exact duplicates are merged first. A line emits variants only if another line shares one of its k + 1 segments, since
k edits must leave at least one segment unchanged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import with_doc_key, apply_text_udf, slice_texts, unpack_row
from lossdev.llm.frames import (
    Stage,
    skew_aware_join,
    number_rows,
    staged,
    with_group_stats,
    workspace,
)
from lossdev.llm.words import HASH_MULTIPLIER, SPACED, mix64, offsets, split_words

HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, 1 << 64)
WIDTH_BITS = 4
BATCH_VARIANTS = 100_000


@dataclass(frozen=True)
class EditBound:
    """The edit distance threshold within which two lines count as duplicates.

    Attributes:
        max_edits: Maximum insertions, deletions and substitutions, k. A line of n units has about n ** k variants.
        unit: ``"word"`` to split on ASCII whitespace, or ``"character"`` for the characters of the trimmed line.
        min_units: Shorter lines must match unit for unit, since a few edits would make them match unrelated lines.
    """

    max_edits: int = 1
    unit: str = "word"
    min_units: int = 6

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.max_edits < self.min_units
        ):
            raise ValueError(
                "the unit is 'word' or 'character', and 0 <= max_edits < min_units"
            )

    def units(self, line: bytes) -> Sequence:
        return (
            line.split()
            if self.unit == "word"
            else line.strip().decode(errors="replace")
        )

    def unit_hashes(self, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated unit hashes of all lines, and the offsets of the line boundaries."""
        if self.unit == "word":
            words = split_words(lines, SPACED)
            return words.hashes, words.bounds
        texts = [self.units(line) for line in lines]
        return mix64(
            np.frombuffer("".join(texts).encode("utf-32-le"), "<u4") + 1
        ), offsets(list(map(len, texts)))


def dedup_lines(docs: DataFrame, bound: EditBound = EditBound()) -> DataFrame:
    """Remove every line that is within the edit bound of an earlier line, even if that line is also removed.

    Lines end at ``\\n`` and are ordered by ``doc_id``, then by position in the text. Null ids sort last, and different
    texts with the same id are ordered by a hash. Duplicate rows count as one document and get the same result. Blank
    lines are always kept, a null text stays null and has no lines, and empty input gives empty output.

    Returns:
        The documents with the remaining ``text``, the original ``n_lines``, and zero-based ``removed_lines`` indices.
    """
    keyed_docs = with_doc_key(docs)
    with workspace(docs.sparkSession) as stage:
        lines = keyed_docs.select(
            "doc", F.posexplode(F.split("row.text", "\n")).alias("at", "line")
        )
        sketch = apply_text_udf(
            lambda texts: _sketch_lines(texts, bound),
            "digest binary, segments array<long>",
            "line",
        )
        lines = lines.filter(F.col("line").rlike(r"\S")).select(
            F.struct("doc", "at").alias("place"), sketch.alias("s")
        )
        lines = stage(lines.select("place", "s.*"))
        aggregates = (
            F.count("*").alias("count"),
            F.min("place").alias("first"),
            F.first("segments").alias("segments"),
        )
        distinct_lines = stage(lines.groupBy("digest").agg(*aggregates))
        duplicates = skew_aware_join(
            lines.drop("segments"),
            distinct_lines.drop("segments").filter("count > 1"),
            "digest",
            "place",
        )
        near_duplicates = _find_near_duplicate_lines(
            _find_candidate_lines(keyed_docs, distinct_lines, stage), bound, stage
        )
        removed = staged(
            _collect_positions_by_doc(
                duplicates.filter("place != first")
                .select("place")
                .union(near_duplicates)
            )
        )
    rows = keyed_docs.join(removed, "doc", "left").withColumns(
        {"lines": F.split("row.text", "\n"), "chosen": F.coalesce("chosen", F.array())}
    )
    remaining = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "chosen"
    )
    return unpack_row(
        rows,
        text=F.array_join(
            F.transform(remaining, lambda pos: F.col("lines")[pos]), "\n"
        ),
        n_lines=F.zeroifnull(F.array_size("lines")),
        removed_lines=F.col("chosen"),
    )


def _collect_positions_by_doc(positions: DataFrame) -> DataFrame:
    return (
        positions.select("place.*")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("at")).alias("chosen"))
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(
        np.concatenate([np.ones(1, np.uint64), np.full(count, base, np.uint64)])
    )


def _prefix_hashes(units: np.ndarray) -> np.ndarray:
    """Return polynomial prefix hashes. A difference times ``HASH_MULTIPLIER_INVERSE`` shifts its units left by one."""
    return np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(units * _powers(HASH_MULTIPLIER, len(units))[:-1]),
        ]
    )


def _sketch_lines(lines: list[bytes], bound: EditBound) -> dict[str, Sequence]:
    """Compute each line's digest and segment hashes. Near-duplicate lines share at least one segment hash.

    The shorter line of a pair determines the segment width, rounded down so that similar lengths mostly share a width.
    The first segment is a prefix and the last is a suffix. Those in between may be shifted by preceding edits.
    """
    units, bounds = bound.unit_hashes(lines)
    prefixes = _prefix_hashes(units)
    shifts = _powers(HASH_MULTIPLIER_INVERSE, len(units))
    max_edits = bound.max_edits
    long_enough = np.diff(bounds) >= bound.min_units
    line_start = bounds[:-1][long_enough]
    line_end = bounds[1:][long_enough]
    keys = []
    for length_diff in range(max_edits + 1):
        width = np.maximum(line_end - line_start - length_diff, bound.min_units) // (
            max_edits + 1
        )
        rounding_bits = np.maximum(np.frexp(width)[1] - WIDTH_BITS, 0)
        width = width >> rounding_bits << rounding_bits
        inner_segments = [
            (n, line_start + n * width + shift)
            for n in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        for segment_index, start in [
            (0, line_start),
            *inner_segments,
            (max_edits, line_end - width),
        ]:
            start = np.clip(start, line_start, line_end - width)
            keys.append(
                (prefixes[start + width] - prefixes[start]) * shifts[start]
                + np.uint64(segment_index)
            )
    keys = np.sort(np.stack(keys, axis=1)).view(np.int64)
    is_distinct = np.diff(keys, prepend=keys[:, :1] - 1) != 0
    counts = np.zeros(len(lines), np.int64)
    counts[long_enough] = is_distinct.sum(axis=1)
    digests = [
        xxhash.xxh3_128_digest(units[low:high])
        for low, high in pairwise(bounds.tolist())
    ]
    return {
        "digest": digests,
        "segments": pa.ListArray.from_arrays(offsets(counts), keys[is_distinct]),
    }


def _find_candidate_lines(
    keyed_docs: DataFrame, distinct_lines: DataFrame, stage: Stage
) -> DataFrame:
    """Return the text of each distinct line that shares a segment with another, numbered in corpus order."""
    segments = distinct_lines.select(
        F.col("first").alias("place"), F.explode("segments").alias("segment")
    )
    positions = _collect_positions_by_doc(
        with_group_stats(segments, "segment", "place", at_least=2)
    )
    texts = (
        keyed_docs.select("doc", "row.text")
        .join(positions, "doc")
        .withColumn("lines", F.split("text", "\n"))
    )
    lines = texts.select("doc", "lines", F.explode("chosen").alias("at")).select(
        F.struct("doc", "at").alias("place"),
        F.col("lines")[F.col("at")].cast("binary").alias("line"),
    )
    return number_rows(lines.dropDuplicates(["place"]), ["place"], stage)


def _generate_variants(
    units: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield a line's variant keys, with their number of pure deletions and the edit budget left for the other line."""
    prefixes = (
        _prefix_hashes(units) * _powers(HASH_MULTIPLIER_INVERSE, max_edits)[:, None]
    )
    deletion_deltas = prefixes[:-1, :-1] - prefixes[1:, 1:]
    gap_hashes = mix64(np.arange(1, len(units) + 1))
    yield prefixes[0, -1:], 0, max_edits
    for n_edits in range(1, max_edits + 1):
        for prior_deletions in combinations(range(len(units) - 1), n_edits - 1):
            deleted = [
                *([pos] for pos in prior_deletions),
                np.arange(max(prior_deletions, default=-1) + 1, len(units)),
            ]
            variants = sum(
                (deletion_deltas[n, pos] for n, pos in enumerate(deleted)),
                prefixes[n_edits, -1:],
            )
            gaps = [gap_hashes[np.subtract(pos, n)] for n, pos in enumerate(deleted)]
            for n_substitutions in range(n_edits + 1):
                for substituted_gaps in combinations(gaps, n_substitutions):
                    yield sum(
                        substituted_gaps, variants
                    ), n_edits - n_substitutions, max_edits - n_edits


def _find_near_duplicate_lines(
    candidates: DataFrame, bound: EditBound, stage: Stage
) -> DataFrame:
    """Return the positions of the candidate lines that are within the edit bound of an earlier candidate."""

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        keys, *fields = zip(*buffer)
        columns = [np.repeat(field, list(map(len, keys))) for field in fields]
        return pa.record_batch(
            [np.concatenate(keys).view(np.int64), *columns],
            ["key", "dropped", "spare", "number"],
        )

    def emit_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            line_ids = iter(batch["number"].to_pylist())
            for units, bounds in map(bound.unit_hashes, slice_texts(batch["line"])):
                for line, line_id in zip(np.split(units, bounds[1:-1]), line_ids):
                    for keys, n_deletions, remaining_edits in _generate_variants(
                        line, bound.max_edits
                    ):
                        buffer.append((keys, n_deletions, remaining_edits, line_id))
                        if (size := size + len(keys)) >= BATCH_VARIANTS:
                            yield to_record_batch(buffer)
                            buffer, size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(
            map(bound.units, lines.to_pylist()), map(bound.units, others.to_pylist())
        )
        return pa.array(
            [
                is_within_edit_distance(line, other, bound.max_edits)
                for line, other in pairs
            ],
            pa.bool_(),
        )

    schema = "key long, dropped long, spare long, number long"
    variants = stage(
        candidates.select("number", "line").mapInArrow(emit_variants, schema)
    )
    earliest_by_budget = [
        F.min(F.when(F.col("dropped") <= budget, F.col("number")))
        for budget in range(bound.max_edits + 1)
    ]
    joined = with_group_stats(
        variants,
        "key",
        "number",
        F.array(*earliest_by_budget).alias("earliest"),
        at_least=2,
    )
    pairs = joined.select(
        "number", F.col("earliest")[F.col("spare")].alias("partner")
    ).filter("partner < number")
    pairs = stage(pairs.distinct().join(candidates, "number"))
    partners = candidates.select(
        F.col("number").alias("partner"), F.col("line").alias("other")
    )
    partners = pairs.groupBy("partner").count().join(partners, "partner")
    return (
        skew_aware_join(pairs, partners, "partner", "number")
        .filter(is_near_duplicate("line", "other"))
        .select("place")
    )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, using the diagonal transition algorithm."""
    furthest: dict[int, int] = {}
    for edits in range(max_edits + 1):
        previous, furthest = furthest, {}
        for diagonal in range(max(-edits, -len(left)), min(edits, len(right)) + 1):
            steps = (
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            end = min(len(left), len(right) - diagonal)
            pos = min(max(steps), end)
            while pos < end and left[pos] == right[pos + diagonal]:
                pos += 1
            furthest[diagonal] = pos
    return furthest.get(len(right) - len(left)) == len(left)
