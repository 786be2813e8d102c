"""Count tokens under a unigram tokenizer without materializing them.

A unigram tokenizer segments a pre-token into the pieces with the highest total score. The best
score of a prefix does not depend on what follows it, so each task caches distinct pre-tokens in a
trie and computes the Viterbi forward score once per node. No shuffle is needed, and only the
vocabulary is broadcast.
"""

import math
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from factwatch.errors import ParameterError
from factwatch.llm.arrays import sum_segments
from factwatch.llm.batches import add_columns
from factwatch.llm.texts import Texts

# Marker that SentencePiece vocabularies prepend to the first piece of a word.
WORD_START = "▁"

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# A task resets its trie once it exceeds this many nodes (about 130 MB).
MAX_TRIE_NODES = 1 << 20

_BATCH_BYTES = 4 << 20


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the log probability of each non-special piece in a SentencePiece model.

    Unigram models store log probabilities directly. BPE models store only integer ranks, so their
    probabilities are derived from the ranks using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


def count_tokens(
    docs: DataFrame, scores: dict[str, float], max_trie_nodes: int = MAX_TRIE_NODES
) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_probability`, the sum of the token scores.

    A pre-token is a word delimited by ASCII whitespace and prefixed with the word-start marker.
    Out-of-vocabulary characters count as one token per UTF-8 byte. Ties between segmentations go to
    the one with fewer tokens. Null and empty texts produce zeros, and long texts are not truncated.
    All rows are preserved. Existing columns with an output name are overwritten.
    """
    if not scores:
        raise ParameterError("the vocabulary has no pieces")
    suffixes = {
        piece[start:]: -math.inf for piece in scores for start in range(1, len(piece))
    }
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY
    broadcast_scores = docs.sparkSession.sparkContext.broadcast(suffixes | scores)
    trie = None

    def count_batch(batch: pa.RecordBatch):
        nonlocal trie
        if trie is None or len(trie.scores) > max_trie_nodes:
            trie = ForwardTrie(broadcast_scores.value, unknown_score)
        words = Texts.of(batch["text"]).words()
        encoded = words.to_arrow().dictionary_encode()
        unique_words = (
            word.decode(errors="replace") for word in encoded.dictionary.to_pylist()
        )
        terminals = np.fromiter(
            (trie.insert(WORD_START + word) for word in unique_words), np.int64
        )
        terminals = terminals[encoded.indices.to_numpy()]
        totals = (
            sum_segments(np.take(values, terminals), words.offsets)
            for values in (trie.counts, trie.scores)
        )
        return np.diff(words.offsets), *totals

    schema = "n_pretokens long, n_tokens long, log_probability double"
    return add_columns(docs, count_batch, schema, batch_bytes=_BATCH_BYTES)


def token_totals(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate document, pre-token and token counts and fertility (tokens per pre-token) by group."""
    return token_counts.groupBy(*group_cols).agg(
        count("*").alias("n_documents"),
        F.sum("n_pretokens").alias("n_pretokens"),
        F.sum("n_tokens").alias("n_tokens"),
        try_divide(F.sum("n_tokens"), F.sum("n_pretokens")).alias("fertility"),
    )


class ForwardTrie:
    """A trie of pre-token prefixes, each with the score and token count of its best segmentation.

    `pieces` maps each piece to its score and every other suffix of a piece to negative infinity,
    so the search for a prefix's last piece can stop as soon as a longer match is impossible.
    """

    def __init__(self, pieces: dict[str, float], unknown_score: float) -> None:
        self._pieces = pieces
        self._unknown_score = unknown_score
        self._children: dict[int, int] = {}
        self.scores = array("d", [0.0])
        self.counts = array("q", [0])

    def insert(self, pretoken: str) -> int:
        """Insert a pre-token and return its terminal node. Only new prefixes are scored."""
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, pretoken):
            edge = code_point << 32 | node
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return node

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Score the prefix that extends `path` by one character and return its new node."""
        pieces = self._pieces
        scores = self.scores
        counts = self.counts
        end = len(path)
        last_char = pretoken[end - 1]
        best_score = pieces.get(last_char, -math.inf)
        best_count = 1
        if best_score == -math.inf:
            best_score = self._unknown_score
            best_count = len(last_char.encode())
        best_score = best_score + scores[path[-1]]
        best_count = best_count + counts[path[-1]]
        for start in range(end - 2, -1, -1):
            score = pieces.get(pretoken[start:end])
            if score is None:
                break
            node = path[start]
            score += scores[node]
            if score > best_score or (
                score == best_score and counts[node] + 1 < best_count
            ):
                best_score, best_count = score, counts[node] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1
