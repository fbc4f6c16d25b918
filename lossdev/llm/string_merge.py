"""Front coding and k-way merging of sorted byte strings, using a loser tree that tracks longest common prefixes (LCP).

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

EXHAUSTED = -1


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(left), len(right))
    diff_bits = int.from_bytes(left[known:end], "big") ^ int.from_bytes(
        right[known:end], "big"
    )
    return end - (diff_bits.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its LCP length with the previous string and its remaining suffix."""
    lcps = [
        common_prefix(previous, string)
        for previous, string in pairwise([b"", *strings])
    ]
    return lcps, [string[length:] for string, length in zip(strings, lcps)]


def merge_runs(
    shared: Sequence[int], tails: Sequence[bytes], bounds: Sequence[int]
) -> Iterator[tuple[int, int, bytes]]:
    """Merge concatenated, front-coded sorted runs. Every run must be non-empty.

    Yields (input index, LCP length with the previous string, string) in sorted order.

    Each node stores the loser of its last comparison and the loser's LCP with the winner. Of two strings that follow
    the same winner, the one with the longer LCP sorts first. Bytes are therefore compared only when the LCPs are equal,
    and only past that prefix.
    """
    n_runs = len(bounds) - 1
    cursors = list(bounds[:-1])
    heads = [tails[cursor] for cursor in cursors]
    losers, loser_lcps = [0] * n_runs, [0] * n_runs

    def update_node(node: int, run: int, lcp: int) -> tuple[int, int]:
        stored_run = losers[node]
        stored_lcp = loser_lcps[node]
        if stored_lcp > lcp:
            losers[node], loser_lcps[node] = run, lcp
            return stored_run, stored_lcp
        if stored_lcp == lcp != EXHAUSTED:
            mismatch_pos = loser_lcps[node] = common_prefix(
                heads[run], heads[stored_run], lcp
            )
            if (
                heads[stored_run][mismatch_pos : mismatch_pos + 1]
                < heads[run][mismatch_pos : mismatch_pos + 1]
            ):
                losers[node] = run
                return stored_run, lcp
        return run, lcp

    winners = [0] * n_runs + list(range(n_runs))
    for node in reversed(range(1, n_runs)):
        losers[node] = winners[2 * node + 1]
        winners[node], _ = update_node(node, winners[2 * node], 0)

    run, lcp = (winners[1], 0) if n_runs else (0, EXHAUSTED)
    while lcp != EXHAUSTED:
        yield cursors[run], lcp, heads[run]
        cursor = cursors[run] = cursors[run] + 1
        lcp = shared[cursor] if cursor < bounds[run + 1] else EXHAUSTED
        if lcp != EXHAUSTED:
            heads[run] = heads[run][:lcp] + tails[cursor]
        node = (n_runs + run) // 2
        while node:
            run, lcp = update_node(node, run, lcp)
            node //= 2
