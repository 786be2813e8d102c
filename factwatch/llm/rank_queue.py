"""A priority queue of positions, keyed by merge rank."""

from itertools import pairwise

import numpy as np

from factwatch.llm.arrays import run_offsets


class RankQueue:
    """A bucket queue with one bucket per rank, indexed by a hierarchical bitmap of 64-bit words.

    A set bit marks a non-empty bucket at the lowest level and a nonzero child word at higher
    levels, so finding the minimum rank takes one find-first-set per level.
    """

    def __init__(self, n_ranks: int) -> None:
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, ignoring ranks >= `n_ranks`."""
        order = np.argsort(ranks)[: np.count_nonzero(ranks < self._n_ranks)]
        ranks, positions = ranks[order], positions[order]
        runs = run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[runs[:-1]].tolist(), pairwise(runs.tolist())
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the bucket with the lowest rank and return its rank and positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = 64 * rank + (word & -word).bit_length() - 1
        return rank, np.concatenate(self._close(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank] = []
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] |= 1 << bit

    def _close(self, rank: int) -> list[np.ndarray]:
        bucket = self._buckets.pop(rank)
        for level in self._levels:
            rank, bit = divmod(rank, 64)
            level[rank] &= ~(1 << bit)
            if level[rank]:
                break
        return bucket
