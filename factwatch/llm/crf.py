"""Linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Every token has one feature from each of a fixed number of groups. Label 0 is the background label
and also serves as the start and end state of every sequence.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from factwatch.llm.arrays import find_segment_indices, run_offsets


class LinearChainCRF(NamedTuple):
    """CRF parameters: feature-label weights and label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores for each token and label, given one feature array per group."""
        return sum(self.weights.take(group, axis=0) for group in features)

    def decode(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence.

        If a token's background emission score exceeds the others by more than its two transitions
        could gain, the best path must label it as background. Viterbi decoding therefore only
        needs to run on the segments between such tokens, and the result is still exact.
        """
        emissions = self.emissions(features)
        trans = self.transitions
        max_gain = (trans - trans[:, :1]).max(axis=0) + (trans - trans[:1]).max(axis=1)
        is_candidate = np.zeros(len(emissions), bool)
        for label in range(1, len(trans)):
            is_candidate |= emissions[:, label] + max_gain[label] >= emissions[:, 0]
        tokens = np.flatnonzero(is_candidate)
        segment_offsets = run_offsets(
            tokens - np.arange(len(tokens)), find_segment_indices(offsets, tokens)
        )
        labels = np.zeros(len(emissions), np.int8)
        labels[tokens] = _viterbi(emissions[tokens], trans, segment_offsets)
        return labels


def fit_crf(
    features: list[np.ndarray],
    labels: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    steps: int = 40,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch AdaGrad.

    `shape` is `(n_features, n_labels)`.
    """
    n_features, n_labels = shape
    model = LinearChainCRF(np.zeros(shape), np.zeros((n_labels, n_labels)))
    grad_sq_sums = [np.full_like(param, 1e-8) for param in model]
    observed = np.eye(n_labels)[labels]
    _, observed_trans = _forward_backward(
        observed, np.ones_like(model.transitions), offsets
    )
    for _ in range(steps):
        potentials = np.exp(model.emissions(features))
        marginals, expected_trans = _forward_backward(
            potentials, np.exp(model.transitions), offsets
        )
        errors = np.ascontiguousarray((observed - marginals).T)
        weight_grads = [
            sum(np.bincount(x, error, n_features) for x in features) for error in errors
        ]
        gradients = np.stack(weight_grads, axis=1), observed_trans - expected_trans
        for param, grad_sq_sum, gradient in zip(model, grad_sq_sums, gradients):
            gradient = gradient - l2_penalty * param
            grad_sq_sum += gradient**2
            param += 0.5 * gradient / np.sqrt(grad_sq_sum)
    return LinearChainCRF(*(param.astype(np.float32) for param in model))


def _index_by_timestep(offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return token indices grouped by timestep, and the last index of each non-empty sequence."""
    non_empty = np.diff(offsets) > 0
    tokens = offsets[:-1][non_empty]
    ends = offsets[1:][non_empty]
    timesteps, last_tokens = [tokens], ends - 1
    while (has_next := tokens + 1 < ends).any():
        tokens = tokens[has_next] + 1
        ends = ends[has_next]
        timesteps.append(tokens)
    return timesteps, last_tokens


def _viterbi(
    emissions: np.ndarray, trans: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    (first_tokens, *later_steps), last_tokens = _index_by_timestep(offsets)
    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.int8)
    best_scores[first_tokens] += trans[0]
    for tokens in later_steps:
        path_scores = best_scores[tokens - 1][:, :, None] + trans
        best_scores[tokens] += path_scores.max(axis=1)
        backpointers[tokens] = path_scores.argmax(axis=1)
    labels = np.zeros(len(emissions), np.int8)
    labels[last_tokens] = (best_scores[last_tokens] + trans[:, 0]).argmax(axis=1)
    for tokens in reversed(later_steps):
        labels[tokens - 1] = backpointers[tokens, labels[tokens]]
    return labels


def _forward_backward(
    potentials: np.ndarray, trans: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with forward-backward."""
    (first_tokens, *later_steps), last_tokens = _index_by_timestep(offsets)
    ones = np.ones((len(trans), 1))
    prev_alpha = np.zeros_like(potentials)
    beta = potentials.copy()
    prev_alpha[first_tokens, 0] = 1
    for tokens in later_steps:
        forward = (
            prev_alpha.take(tokens - 1, axis=0)
            @ trans
            * potentials.take(tokens - 1, axis=0)
        )
        prev_alpha[tokens] = forward / (forward @ ones)
    beta[last_tokens] *= trans[:, 0]
    for tokens in reversed(later_steps):
        backward = beta.take(tokens, axis=0) @ trans.T
        beta[tokens - 1] *= backward / (backward @ ones)
    beta /= (prev_alpha @ trans * beta) @ ones
    marginals = prev_alpha @ trans * beta
    expected_trans = prev_alpha.T @ beta * trans
    expected_trans[:, 0] += marginals[last_tokens].sum(axis=0)
    return marginals, expected_trans
