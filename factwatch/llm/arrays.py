"""Array idioms that the operators use inside their tasks."""

import numpy as np

# The constants of SplitMix64: the golden ratio and the two multipliers of its finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive stretches of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers start, start + 1, ... of each stretch, one stretch after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The index of the stretch in which each position lies."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch of the values; zero for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    found = np.add.reduceat(values, offsets[filled])
    totals = np.zeros(len(offsets) - 1, found.dtype)
    totals[filled] = found
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the columns changes."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[0] = is_edge[-1] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return is_edge.nonzero()[0]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as ascending spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_edge = np.ones(len(starts) + 1, bool)
    is_edge[1:-1] = starts[1:] > ends[:-1]
    return starts[is_edge[:-1]], ends[is_edge[1:]]


class HashSet:
    """Sorted 64-bit hashes behind a sieve that turns most other values away with one read."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self._hashes = sorted_hashes
        self._mask = (16 << len(sorted_hashes).bit_length()) - 1
        self._sieve = np.zeros(self._mask + 1, bool)
        self._sieve[sorted_hashes & self._mask] = True

    def matches(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The indexes of the values that are in the set, ascending, and of the equal hashes."""
        passed = np.flatnonzero(self._sieve[values & self._mask])
        first = np.searchsorted(self._hashes, values[passed])
        counts = np.searchsorted(self._hashes, values[passed], side="right") - first
        return np.repeat(passed, counts), concat_ranges(first, counts)
