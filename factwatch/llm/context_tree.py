"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is predicted as eight binary decisions, and each decision has a tree of contexts: the last
byte, the last two, and so on. Every node holds a Krichevsky-Trofimov (KT) estimate, weighted
against its children by their likelihoods on the training text. The result is the Bayesian
mixture over all prunings of the tree. It depends only on counts, not on observation order, so the
counts can be aggregated in Spark.

An *n-gram* key packs a context and the next byte, with the oldest byte least significant. A *node*
key packs a context in its high bits, then a leading 1 and the bits of the current byte seen so far.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from factwatch.llm.arrays import lengths_to_offsets
from factwatch.llm.texts import Texts

# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"

# Contexts with the same two-byte suffix are processed in one task. At maximum depth, the alphabet
# size limits each subtree to 2 ** 24 n-grams, and the levels above it to 2 ** 16 nodes.
SUBTREE_DEPTH = 2
MAX_DEPTH = 4


def extract_ngrams(texts: Texts, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every byte and end-of-text symbol, along with per-text offsets."""
    padded = (BOUNDARY * depth).join([b"", *texts.to_arrow().to_pylist(), b""])
    octets = Texts(padded, np.array([0, len(padded)])).octets()
    counts = np.diff(texts.offsets) + 1
    starts = texts.offsets[:-1] + depth * np.arange(len(counts))
    packed = np.concatenate(
        [octets[i : i + n] for i, n in zip(starts, counts)] or [octets[:0]]
    )
    packed &= (1 << 8 * depth + 8) - 1
    return packed.view(np.int64), lengths_to_offsets(counts)


def compute_code_lengths(counts_df: DataFrame, depth: int) -> DataFrame:
    """Add `bits`, the code length of a byte given its context, to n-gram `key`/`count` rows."""
    suffix = shiftright("key", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        256**SUBTREE_DEPTH - 1
    )
    subtrees = counts_df.withColumn("ending", suffix).groupBy("ending")

    def compute_subtree_stats(table: pa.Table) -> pa.Table:
        *_, (roots, _) = _iter_levels_bottom_up(
            _Decisions.of(table, depth), depth - SUBTREE_DEPTH
        )
        return pa.table(roots._replace(nodes=_get_parent_nodes(roots.nodes))._asdict())

    subtree_stats = (
        subtrees.applyInArrow(
            compute_subtree_stats,
            "nodes long, zeros double, ones double, log_mixed double",
        )
        .groupBy("nodes")
        .agg(*(F.sum(name) for name in _Level._fields[1:]))
        .toArrow()
    )
    level_one, _ = _Level.of(*(column.to_numpy() for column in subtree_stats.columns))
    top_levels = [
        (level.nodes, *level.vote()) for level in (level_one, level_one.above()[0])
    ]
    top_levels_bc = counts_df.sparkSession.sparkContext.broadcast(top_levels)

    def add_code_lengths(table: pa.Table) -> pa.Table:
        decisions = _Decisions.of(table, depth)
        prob_one = 0.0
        for height, (level, index) in enumerate(
            _iter_levels_bottom_up(decisions, depth - SUBTREE_DEPTH)
        ):
            estimate, weight = level.vote()
            prob_one += (weight[index] if height else 1) * (estimate[index] - prob_one)
        nodes = level.nodes
        for top_nodes, estimate, weight in top_levels_bc.value:
            nodes = _get_parent_nodes(nodes)
            top_index = top_nodes.searchsorted(nodes)[index]
            prob_one += weight[top_index] * (estimate[top_index] - prob_one)
        prob_outcome = np.where(decisions.outcomes, prob_one, 1 - prob_one)
        bits = -np.log2(prob_outcome).reshape(-1, 8).sum(axis=1)
        return table.select(["key", "count"]).append_column("bits", pa.array(bits))

    return subtrees.applyInArrow(add_code_lengths, "key long, count long, bits double")


class _Decisions(NamedTuple):
    """Leaf node, outcome and n-gram count for each of the eight binary decisions per n-gram."""

    nodes: np.ndarray
    outcomes: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(table: pa.Table, depth: int) -> "_Decisions":
        byte, context = np.divmod(table["key"].to_numpy()[:, None], 256**depth)
        bits_left = np.arange(8, 0, -1)
        nodes = context << 8 | (256 | byte) >> bits_left
        outcomes = byte >> bits_left - 1 & 1
        return _Decisions(
            nodes.ravel(), outcomes.ravel(), np.repeat(table["count"].to_numpy(), 8)
        )


class _Level(NamedTuple):
    """The nodes at one tree depth, with their bit counts and weighted log probabilities."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_mixed: np.ndarray

    @staticmethod
    def of(nodes, zeros, ones, log_children=None) -> tuple["_Level", np.ndarray]:
        """Aggregate entries by node. Return the level and the node index of each entry."""
        nodes, index = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(index, zeros)
        ones = np.bincount(index, ones)
        log_mixed = _kt_log_probability(zeros, ones)
        if log_children is not None:
            log_mixed = np.logaddexp(
                log_mixed, np.bincount(index, log_children)
            ) - np.log(2)
        return _Level(nodes, zeros, ones, log_mixed), index

    def above(self) -> tuple["_Level", np.ndarray]:
        """Return the parent level (one less byte of context) and each node's parent index."""
        return _Level.of(
            _get_parent_nodes(self.nodes), self.zeros, self.ones, self.log_mixed
        )

    def vote(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each internal node's KT estimate of P(1) and its weight against its children."""
        weight = np.exp(_kt_log_probability(self.zeros, self.ones) - self.log_mixed) / 2
        return (self.ones + 0.5) / (self.zeros + self.ones + 1), np.minimum(weight, 1)


def _iter_levels_bottom_up(
    decisions: _Decisions, steps: int
) -> Iterator[tuple[_Level, np.ndarray]]:
    """Yield each level from the leaves up, along with every decision's node index in that level."""
    ones = decisions.counts * decisions.outcomes
    level, index = _Level.of(decisions.nodes, decisions.counts - ones, ones)
    yield level, index
    for _ in range(steps):
        level, parents = level.above()
        index = parents[index]
        yield level, index


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    return nodes >> 16 << 8 | nodes & 255


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - np.log(np.pi)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma using Stirling's series at x + 8, where its error is below 1e-11."""
    z = x + 8
    inv_z_sq = 1 / (z * z)
    series = (
        1 / 12 - inv_z_sq * (1 / 360 - inv_z_sq * (1 / 1260 - inv_z_sq / 1680))
    ) / z
    shift_correction = np.log(np.prod([x + step for step in range(8)], axis=0))
    return (z - 0.5) * np.log(z) - z + np.log(2 * np.pi) / 2 + series - shift_correction
