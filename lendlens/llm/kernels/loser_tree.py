"""Merge front-coded sorted runs with an LCP-aware loser tree (Bingmann, Eberle, Sanders, 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from lendlens.llm.kernels.arrays import parent_indices


def merge_runs(
    offsets: np.ndarray, lcps: Sequence[int], tails: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged sort order and the longest common prefix (LCP) array for that order.

    Each input string is front-coded: ``lcps`` holds the number of leading bytes it shares with its
    predecessor in the run, and ``tails`` holds the remaining bytes. Runs must be non-empty.

    Strings are never decoded. Each loser stays encoded relative to the string that beat it, so any
    two being compared share the same reference string. The longer LCP wins immediately. On a tie,
    the tails are compared and their common prefix is stripped from the loser's tail.
    """
    n_runs, sentinel = len(offsets) - 1, len(tails)
    lcps, tails = [*lcps, -1], [*tails, b""]
    run_ids = parent_indices(offsets).tolist()
    run_ends = offsets[1:].tolist()
    losers: list[int | None] = [None] * n_runs

    def sift_up(candidate: int, run: int) -> int | None:
        """Compare from a run's leaf to the root, stopping at an empty node while initialising."""
        node, lcp = (n_runs + run) >> 1, lcps[candidate]
        while node:
            other = losers[node]
            if other is None:
                losers[node] = candidate
                return None
            if lcps[other] > lcp:
                losers[node], candidate, lcp = candidate, other, lcps[other]
            elif lcps[other] == lcp:
                low, high = tails[candidate], tails[other]
                if high < low:
                    losers[node], candidate, other, low, high = (
                        candidate,
                        other,
                        candidate,
                        high,
                        low,
                    )
                if high.startswith(low):
                    tail_lcp = len(low)
                else:
                    tail_lcp = 0
                    while low[tail_lcp] == high[tail_lcp]:
                        tail_lcp += 1
                if tail_lcp:
                    lcps[other], tails[other] = lcp + tail_lcp, high[tail_lcp:]
            node >>= 1
        return candidate

    winner, order = sentinel, []
    for run, start in enumerate(offsets[:-1].tolist()):
        winner = sift_up(start, run)
    while winner != sentinel:
        order.append(winner)
        run = run_ids[winner]
        winner = sift_up(winner + 1 if winner + 1 < run_ends[run] else sentinel, run)
    sorted_indices = np.array(order, np.int64)
    return sorted_indices, np.array(lcps)[sorted_indices]
