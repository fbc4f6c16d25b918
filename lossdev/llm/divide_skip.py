"""T-occurrence search over a block's inverted index using DivideSkip (Li, Lu and Lu, 2008)."""

import math
from bisect import bisect_left
from heapq import heapify, heappop, heappush

import numpy as np

from lossdev.llm.words import mix64

# Cost of a binary search probe relative to a heap operation, as estimated in the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """Map each token to a sorted posting list of the IDs of records that contain it.

    Tokens that occur in the same records share one posting list, which a query weights by the number of its tokens
    that map to that list. Near-duplicate records produce few distinct lists.
    """

    def __init__(self, tokens: np.ndarray, record_ids: np.ndarray, n_tokens: int):
        posting_hashes = np.zeros(n_tokens, np.uint64)
        np.add.at(posting_hashes, tokens, mix64(record_ids + 1))
        unique_hashes, canonical_tokens, self.list_of = np.unique(
            posting_hashes, return_index=True, return_inverse=True
        )
        is_canonical = canonical_tokens[self.list_of[tokens]] == tokens
        self.stride = int(record_ids.max(initial=0)) + 1
        self.postings = np.sort(
            self.list_of[tokens[is_canonical]] * self.stride + record_ids[is_canonical]
        )
        self.lengths = np.bincount(
            self.postings // self.stride, minlength=len(unique_hashes)
        )
        self.lists = [
            postings.tolist()
            for postings in np.split(
                self.postings % self.stride, np.cumsum(self.lengths)[:-1]
            )
        ]

    def probe(self, list_ids: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        """Return a boolean membership matrix of posting lists (rows) by records (columns), using binary search."""
        search_keys = list_ids[:, None] * self.stride + record_ids
        return (
            self.postings.take(np.searchsorted(self.postings, search_keys), mode="clip")
            == search_keys
        )

    def search(
        self, tokens: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the record IDs below ``id_limit`` that match at least ``min_overlap`` tokens, and their overlaps.

        The longest posting lists are excluded from the merge. A record must reach the remaining overlap in the short
        lists alone, so only those are merged, and the long lists are probed for the few resulting candidates.
        """
        list_ids, weights = np.unique(self.list_of[tokens], return_counts=True)
        order = np.argsort(-self.lengths[list_ids])
        list_ids, weights = list_ids[order], weights[order]
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (PROBE_COST * math.log2(self.lengths[list_ids[0]] + 1) + 1),
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        short_lists = [self.lists[list_id] for list_id in list_ids[n_long:].tolist()]
        candidates = merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            min_overlap - int(weights[:n_long].sum()),
            id_limit,
        )
        record_ids, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T
        overlaps = overlaps + weights[:n_long] @ self.probe(
            list_ids[:n_long], record_ids
        )
        return record_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], min_overlap: int, id_limit: int
) -> list[tuple[int, int]]:
    """Return ``(record_id, weight)`` for IDs below ``id_limit`` whose total list weight is at least ``min_overlap``."""
    heap = [
        (postings[0], list_idx)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    matches = []
    while heap and (record_id := heap[0][0]) < id_limit:
        popped, weight = [], 0
        while heap and (
            heap[0][0] == record_id or weight + weights[heap[0][1]] < min_overlap
        ):
            list_idx = heappop(heap)[1]
            popped.append(list_idx)
            weight += weights[list_idx]
        if weight >= min_overlap:
            matches.append((record_id, weight))
            next_id = record_id + 1
        else:
            # The popped lists cannot reach the threshold alone, so skip to the smallest record ID left in the heap.
            next_id = heap[0][0] if heap else id_limit
        for list_idx in popped:
            postings = posting_lists[list_idx]
            if (position := bisect_left(postings, next_id)) < len(postings):
                heappush(heap, (postings[position], list_idx))
    return matches
