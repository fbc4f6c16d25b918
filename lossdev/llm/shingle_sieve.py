"""Count each text's shingles that also occur in another text, shuffling eight bytes per shingle.

A posting is a 64-bit word with part of the shingle hash in the high bits and the owner ID (``holder``), a hash of the
text, in the low bits. Other bits of the shingle hash select the bucket. Hash collisions can only overestimate a count.

A shingle shared by several texts in one slice is sent to its bucket once, without an owner. Each of those texts is
counted through an owner-only posting, and these are spread across all buckets. This avoids skew: however frequent a
shingle or a text is, it contributes only about one posting per slice to a bucket.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossdev.llm.documents import SLICE_ROWS, slice_texts
from lossdev.llm.words import (
    SPACED_LOWER,
    mix64,
    hash_ngrams,
    find_run_bounds,
    split_words,
)
from lossdev.session import get_shuffle_partitions

OWNER_BITS = 40
SHINGLE_BITS = 64 - OWNER_BITS
ROW_BITS = SLICE_ROWS.bit_length()
BUCKET_BITS = 64 - SHINGLE_BITS - ROW_BITS
TEXT_BYTES_PER_BUCKET = 4 << 20


def to_owner_id(text_hash: Column) -> Column:
    """Derive a nonzero owner ID from a 64-bit text hash."""
    return F.shiftrightunsigned(text_hash, SHINGLE_BITS).bitwiseOR(1)


def count_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``shared`` per ``holder``: an upper bound on the shingles its binary ``text`` shares with other texts."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(
        2 * get_shuffle_partitions(texts.sparkSession),
        total_bytes // TEXT_BYTES_PER_BUCKET,
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduplicated = batch.take(
                find_run_bounds(batch["text"].to_numpy(zero_copy_only=False))[:-1]
            )
            owner_ids = deduplicated["holder"].to_numpy().astype(np.uint64)
            for text_slice in slice_texts(deduplicated["text"]):
                for bucket_hashes, postings in _build_postings(
                    text_slice, owner_ids, shingle_words
                ):
                    yield _pack_postings(bucket_hashes, postings, n_buckets)
                owner_ids = owner_ids[len(text_slice) :]

    # Sorting makes duplicates adjacent and ensures that a retried task emits the same blocks as its first attempt.
    sorted_texts = texts.select("holder", "text").sortWithinPartitions("holder")
    bucketed_postings = sorted_texts.mapInArrow(
        emit_postings, "bucket int, postings binary"
    )
    shared_owners = bucketed_postings.groupBy("bucket").applyInArrow(
        _find_shared_shingle_owners, "holder long"
    )
    return shared_owners.groupBy("holder").agg(F.count("*").alias("shared"))


def _build_postings(
    texts: list[bytes], owner_ids: np.ndarray, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (sorted bucket hashes, postings) for a slice's shingle postings, then for its owner-only postings."""
    hashes, rows = hash_ngrams(split_words(texts, SPACED_LOWER), shingle_words)
    pairs = np.sort((hashes >> ROW_BITS << ROW_BITS) | rows.astype(np.uint64))
    pairs = pairs[find_run_bounds(pairs)[:-1]]
    shingles = pairs >> ROW_BITS
    owners = owner_ids[pairs & ((1 << ROW_BITS) - 1)]
    run_bounds = find_run_bounds(shingles)
    starts = run_bounds[:-1]
    counts = np.diff(run_bounds)
    yield shingles[starts] >> SHINGLE_BITS, (shingles[starts] << OWNER_BITS) | (
        owners[starts] * (counts == 1)
    )
    is_shared = np.repeat(counts > 1, counts)
    bucket_hashes = mix64(pairs[is_shared]) >> (64 - BUCKET_BITS)
    order = np.argsort(bucket_hashes)
    yield bucket_hashes[order], owners[is_shared][order]


def _pack_postings(
    bucket_hashes: np.ndarray, postings: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    bucket_ids = ((bucket_hashes * np.uint64(n_buckets)) >> BUCKET_BITS).astype(
        np.int32
    )
    run_bounds = find_run_bounds(bucket_ids)
    packed = [
        postings[start:end].tobytes() for start, end in pairwise(run_bounds.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[run_bounds[:-1]],
            "postings": pa.array(packed, pa.binary()),
        }
    )


def _find_shared_shingle_owners(bucket: pa.Table) -> pa.Table:
    """Return the owner ID of each owner-only posting and of each posting whose shingle has multiple owners."""
    postings = np.sort(
        np.frombuffer(b"".join(bucket["postings"].to_pylist()), np.uint64)
    )
    run_bounds = find_run_bounds(postings >> OWNER_BITS)
    first = postings[run_bounds[:-1]]
    last = postings[run_bounds[1:] - 1]
    is_shared = (first != last) | (first >> OWNER_BITS == 0)
    owner_ids = postings[np.repeat(is_shared, np.diff(run_bounds))] & (
        (1 << OWNER_BITS) - 1
    )
    return pa.table({"holder": owner_ids[owner_ids > 0].astype(np.int64)})
