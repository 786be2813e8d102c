"""Build suffix and LCP (longest common prefix) arrays by induced sorting in external memory.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013),
using disk-backed priority queues. A suffix is *L-type* if it sorts after the suffix at the next
position, and *S-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by
an L-type one. The LMS order induces the L-type order, which in turn induces the S-type order. LMS
suffixes are sorted by recursing on a reduced text with one name (rank) per LMS substring, until
that text can be sorted in memory.

Suffixes are streamed in blocks. Only texts and lookup tables need random access, and they are
memory-mapped when large.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from factwatch.llm.arrays import run_offsets
from factwatch.llm.spill import MemoryBudget, SpillQueue, Spool, stable_argsort

# Blocks of (positions, LCPs), where each LCP is relative to the previous suffix in the stream.
Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]

# Column indices of a queued suffix. The key is twice the symbol's rank, plus one for a seed.
_KEY, _POSITION, _LCP, _KEY_BEFORE = range(4)

# Approximate bytes per symbol needed for in-memory prefix doubling.
_DOUBLING_BYTES = 64


def sort_suffixes(text: np.ndarray, n_symbols: int, memory: MemoryBudget) -> Suffixes:
    """Yield all suffixes of `text` in descending order. Symbols must be less than `n_symbols`."""
    if not len(text):
        return
    lms_positions = _find_lms_positions(text, memory)
    reduced_text, n_names = _name_lms_substrings(text, n_symbols, lms_positions, memory)
    if len(reduced_text) * _DOUBLING_BYTES > memory.bytes:
        order = _reverse_suffix_order(
            sort_suffixes(reduced_text, n_names, memory), memory
        )
    else:
        order = _sort_by_doubling(reduced_text, memory)
    for rows in _induce(
        text,
        n_symbols,
        _map_to_lms_suffixes(order, text, lms_positions, memory),
        memory,
        True,
    ):
        yield rows[:, _POSITION], rows[:, _LCP]


def _find_lms_positions(text: np.ndarray, memory: MemoryBudget) -> np.ndarray:
    """Return the LMS positions, where the symbol decreases and the next change is an increase."""
    lms_positions = Spool(memory)
    last_change = np.zeros(0, np.int64)
    for block in memory.blocks(len(text) - 1):
        changes = np.flatnonzero(text[1:][block] != text[block]) + block.start + 1
        changes = np.concatenate([last_change, changes])
        is_decrease = text[changes] < text[changes - 1]
        lms_positions.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
        last_change = changes[-1:]
    return lms_positions.to_array(np.int64)


def _name_lms_substrings(
    text: np.ndarray, n_symbols: int, lms_positions: np.ndarray, memory: MemoryBudget
) -> tuple[np.ndarray, int]:
    """Rank distinct LMS substrings in suffix order; return the reduced text and alphabet size."""
    names = memory.array(len(lms_positions), _index_type(len(lms_positions)))
    unsorted_seeds = (
        (lms_positions[block], 0) for block in memory.blocks(len(lms_positions))
    )
    n_names = prev_position = prev_length = 0
    for rows in _induce(text, n_symbols, unsorted_seeds, memory, False):
        is_s_type = rows[:, _KEY] % 2 == 0
        ends_chain = rows[:, _KEY_BEFORE] == 2 * n_symbols
        positions = rows[:, _POSITION][
            is_s_type & ends_chain & (rows[:, _POSITION] > 0)
        ]
        if not len(positions):
            continue
        indices = lms_positions.searchsorted(positions.astype(np.int64))
        is_last = indices + 1 == len(lms_positions)
        lengths = (
            np.where(is_last, len(text), lms_positions.take(indices + 1, mode="clip"))
            - positions
            + 1
        )
        same_length = np.flatnonzero(lengths == _shift_right(lengths, prev_length))
        pairs = (
            positions[same_length],
            _shift_right(positions, prev_position)[same_length],
        )
        is_new = np.ones(len(positions), bool)
        is_new[same_length] = (
            _compute_lcp(text, *pairs, memory, lengths[same_length])
            < lengths[same_length]
        )
        ranks = n_names + np.cumsum(is_new)
        names[indices] = ranks
        n_names = int(ranks[-1])
        prev_position = positions[-1]
        prev_length = lengths[-1]
    return np.subtract(n_names, names, out=names), n_names


def _sort_by_doubling(reduced_text: np.ndarray, memory: MemoryBudget) -> Suffixes:
    """Sort suffixes in ascending order using in-memory prefix doubling."""
    ranks, order = [np.append(reduced_text + 1, 0).astype(np.int32)], np.argsort(
        reduced_text
    )
    while ranks[-1].max() < len(reduced_text):
        prefix_length = 1 << len(ranks) - 1
        rank_pairs = ranks[-1][:-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] |= ranks[-1][prefix_length:-1]
        order = np.argsort(rank_pairs)
        ranks.append(np.zeros_like(ranks[-1]))
        ranks[-1][order] = np.cumsum(np.diff(rank_pairs[order], prepend=0) != 0)
    lcps = np.zeros(len(reduced_text), np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcps[1:] += (
            rank[order[1:] + lcps[1:]] == rank[order[:-1] + lcps[1:]]
        ) * 2**power
    return ((order[block], lcps[block]) for block in memory.blocks(len(reduced_text)))


def _map_to_lms_suffixes(
    order: Suffixes, text: np.ndarray, lms_positions: np.ndarray, memory: MemoryBudget
) -> Suffixes:
    """Map sorted suffixes of the reduced text to LMS positions and LCPs in the original text."""
    prev_position = len(text)
    for indices, reduced_lcps in order:
        positions = lms_positions[indices]
        min_lcps = lms_positions[indices + reduced_lcps] - positions
        predecessors = _shift_right(positions, prev_position)
        yield positions, min_lcps + _compute_lcp(
            text, positions + min_lcps, predecessors + min_lcps, memory
        )
        prev_position = positions[-1]


def _reverse_suffix_order(suffixes: Suffixes, memory: MemoryBudget) -> Suffixes:
    """Yield the suffixes in reverse order, realigning their LCPs."""
    spool, carry_lcp = Spool(memory), 0
    for block in suffixes:
        spool.append(np.stack(block, axis=1))
    for rows in reversed(spool):
        yield rows[:, 0], _shift_right(rows[:, 1], carry_lcp)
        carry_lcp = rows[-1, 1]


def _induce(
    text: np.ndarray,
    n_symbols: int,
    lms_suffixes: Iterable,
    memory: MemoryBudget,
    with_lcp: bool,
) -> Iterator[np.ndarray]:
    """Induce the rows of all suffixes, in descending order, from ascending LMS suffixes."""

    def induce_l_type_suffixes() -> Suffixes:
        for rows in _InductionPass(text, n_symbols, memory, with_lcp, upwards=True).run(
            lms_suffixes
        ):
            rows = rows.compress(rows[:, _KEY] % 2 == 0, axis=0)
            yield rows[:, _POSITION], rows[:, _LCP]

    descending_pass = _InductionPass(text, n_symbols, memory, with_lcp, upwards=False)
    return descending_pass.run(_reverse_suffix_order(induce_l_type_suffixes(), memory))


class _InductionPass:
    """An induced sorting pass: suffix i enqueues suffix i - 1 unless the scan is past its key."""

    def __init__(
        self,
        text: np.ndarray,
        n_symbols: int,
        memory: MemoryBudget,
        with_lcp: bool,
        upwards: bool,
    ) -> None:
        self._text = text
        self._memory = memory
        self._upwards = upwards
        self._no_key = 2 * n_symbols
        self._type = _index_type(max(len(text), n_symbols))
        self._queue = SpillQueue(self._no_key, memory)
        self._minima = (
            _RangeMinTracker(self._no_key, self._type, memory) if with_lcp else None
        )

    def run(self, seeds: Iterable) -> Iterator[np.ndarray]:
        queue = self._queue
        if self._upwards:
            last_suffix = self._rows(np.array([len(self._text) - 1]), 0)
            queue.push(last_suffix)
            if self._minima:
                self._minima.advance(
                    np.zeros(1, self._type), np.zeros(1, int), last_suffix[:, _KEY]
                )
        for positions, lcps in seeds:
            queue.push(self._rows(positions, lcps, is_seed=True))
        prev_row = np.full(4, self._no_key)
        while len(rows := queue.peek()):
            # Dequeue in bulk, stopping at the first row that a newly induced suffix would precede.
            is_preempted = rows[1:, _KEY] > np.minimum.accumulate(
                rows[:-1, _KEY_BEFORE]
            )
            rows = rows[: is_preempted.argmax() + 1] if is_preempted.any() else rows
            queue.drop(len(rows))
            inducing = (rows[:, _KEY_BEFORE] != self._no_key).nonzero()[0]
            lcps = 0
            if self._minima:
                self._mend_seams(rows, prev_row)
                keys = rows[inducing, _KEY_BEFORE]
                lcps = self._minima.advance(rows[:, _LCP], inducing, keys) + 1
            queue.push(self._rows(rows[inducing, _POSITION] - 1, lcps))
            prev_row = rows[-1]
            yield rows

    def _rows(self, positions: np.ndarray, lcps, is_seed: bool = False) -> np.ndarray:
        keys = self._keys(positions) + is_seed
        keys_before = self._keys(positions - 1)
        keys_before[(keys_before < keys) | (positions == 0)] = self._no_key
        rows = np.empty((len(positions), 4), self._type)
        rows[:, _KEY], rows[:, _POSITION] = keys, positions
        rows[:, _LCP], rows[:, _KEY_BEFORE] = lcps, keys_before
        return rows

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        ascending_keys = 2 * self._text.take(positions).astype(self._type)
        return ascending_keys if self._upwards else self._no_key - 2 - ascending_keys

    def _mend_seams(self, rows: np.ndarray, prev_row: np.ndarray) -> None:
        """Recompute the LCP between each symbol's last induced suffix and its first seed.

        Their common prefix is only a run of that symbol.
        """
        keys = rows[:, _KEY]
        boundaries = ((keys ^ _shift_right(keys, prev_row[_KEY])) == 1).nonzero()[0]
        predecessors = _shift_right(rows[:, _POSITION], prev_row[_POSITION])[boundaries]
        rows[boundaries, _LCP] = _compute_lcp(
            self._text, rows[boundaries, _POSITION], predecessors, self._memory
        )


class _RangeMinTracker:
    """Track the minimum of a stream of values since each key was last used.

    Keeps a monotonic stack of the values smaller than all later ones, as no other can be a minimum.
    """

    def __init__(self, n_keys: int, dtype, memory: MemoryBudget) -> None:
        self._last_use = memory.array(n_keys, dtype)
        self._times = np.array([1])
        self._values = np.array([-1], dtype)
        self._now = 2

    def advance(
        self, values: np.ndarray, indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Consume `values` and return the minima for `keys` used at `indices` (-1 on first use)."""
        padded = np.append(values, values[-1])
        minima = np.zeros(len(keys), values.dtype)
        if len(keys):
            order = stable_argsort(keys)
            indices, keys = indices[order], keys[order]
            minima[order[1:]] = np.minimum.reduceat(padded, indices + 1)[:-1]
            runs = run_offsets(keys)
            first_uses, last_uses = runs[:-1], runs[1:] - 1
            stack_indices = self._times.searchsorted(
                self._last_use[keys[first_uses]], side="right"
            )
            prior_minima = np.append(self._values, values[0])[stack_indices]
            prefix_minima = np.minimum.accumulate(padded)[indices[first_uses]]
            minima[order[first_uses]] = np.minimum(prior_minima, prefix_minima)
            self._last_use[keys[last_uses]] = self._now + indices[last_uses]
        times = np.concatenate(
            [self._times, np.arange(self._now, self._now + len(values))]
        )
        suffix_minima = np.minimum.accumulate(
            np.concatenate([self._values, values])[::-1]
        )[::-1]
        retained_indices = run_offsets(suffix_minima)[1:] - 1
        self._times, self._values = (
            times[retained_indices],
            suffix_minima[retained_indices],
        )
        self._now += len(values)
        return minima


def _compute_lcp(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    memory: MemoryBudget,
    max_lengths=None,
) -> np.ndarray:
    """Compute pairwise suffix LCPs by direct comparison, in wider steps as fewer pairs remain."""
    limits = len(text) - np.maximum(left, right)
    limits = limits if max_lengths is None else np.minimum(limits, max_lengths)
    lcps, active_pairs, width = np.zeros(len(left), np.int64), np.arange(len(left)), 4
    while len(active_pairs):
        offsets = lcps[active_pairs] + np.arange(width)[:, None]
        lhs, rhs = (
            text.take(side[active_pairs] + offsets, mode="clip")
            for side in (left, right)
        )
        matched = np.logical_and.accumulate(lhs == rhs).sum(axis=0)
        lcps[active_pairs] += matched
        active_pairs = active_pairs[
            (matched == width) & (lcps[active_pairs] < limits[active_pairs])
        ]
        width = max(4, min(4 * width, memory.block // max(len(active_pairs), 1)))
    return np.minimum(lcps, limits)


def _shift_right(values: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.empty(len(values), values.dtype)
    shifted[0], shifted[1:] = fill_value, values[:-1]
    return shifted


def _index_type(size: int):
    return np.int32 if size < 1 << 29 else np.int64
