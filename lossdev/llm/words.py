"""Tokenise batches of UTF-8 texts into words and word n-grams, represented as arrays of 64-bit hashes."""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

HASH_MULTIPLIER = 0x9E3779B97F4A7C15
SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: Iterable[int], fold_case: bool) -> bytes:
    table = bytes(SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# Translation tables that map separator bytes to spaces. Case folding applies to A-Z only.
SPACED = _build_translation_table(WHITE_SPACE, fold_case=False)
SPACED_LOWER = _build_translation_table(WHITE_SPACE, fold_case=True)
ALPHANUMERIC_LOWER = _build_translation_table(
    [byte for byte in range(128) if not chr(byte).isalnum()], fold_case=True
)


class Words(NamedTuple):
    """A tokenised batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` spans word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spelling(self, start_index: int, count: int) -> list[bytes]:
        return self.data[
            self.starts[start_index] : self.ends[start_index + count - 1]
        ].split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - offsets(lengths)[segment_ids]


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the end index of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def split_words(texts: Sequence[bytes], translation_table: bytes) -> Words:
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    return Words(data, starts, ends, _hash_words(data, starts, ends), bounds)


def _hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in 8-byte chunks, vectorised over all words."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_word_ids = np.flatnonzero(lengths > 8)
    word_ids, chunk_indices = ragged_indices((lengths[long_word_ids] - 1) // 8)
    word_ids = long_word_ids[word_ids]
    byte_offsets = 8 * chunk_indices + 8
    chunks = (
        uint64_view[starts[word_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
    )
    np.add.at(hashes, word_ids, mix64(chunks + mix64(byte_offsets)))
    return mix64(hashes)


def hash_ngrams(words: Words, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word n-gram.

    A text shorter than ``ngram_size`` yields a single n-gram of all its words; a text with no words yields none.
    """
    word_counts = np.diff(words.bounds)
    text_ids, positions = ragged_indices(word_counts)
    remaining = word_counts[text_ids] - positions
    hashes = words.hashes.copy()
    for step in range(1, ngram_size):
        hashes[:-step] += (
            words.hashes[step:]
            * np.uint64(pow(HASH_MULTIPLIER, step, 1 << 64))
            * (remaining[:-step] > step)
        )
    is_ngram_start = (remaining >= ngram_size) | (positions == 0)
    return mix64(hashes[is_ngram_start]), text_ids[is_ngram_start]


def distinct_ngrams(
    words: Words, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes in ascending order, their counts, and the per-text offsets."""
    hashes, text_ids = hash_ngrams(words, ngram_size)
    text_range = np.arange(len(words.bounds))
    for start, end in pairwise(np.searchsorted(text_ids, text_range).tolist()):
        hashes[start:end].sort()
    run_bounds = find_run_bounds(hashes, text_ids)
    return (
        hashes[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(text_ids[run_bounds[:-1]], text_range),
    )
