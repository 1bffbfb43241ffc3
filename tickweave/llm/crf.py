"""A linear-chain conditional random field over BIO (begin, inside, outside) tags (Lafferty et al., 2001).

Sequences are concatenated and processed as a batch, one position at a time. Each sequence is
implicitly padded with an outside tag at both ends.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


class Crf(NamedTuple):
    """`emissions[tag - 1, feature]` scores a tag relative to outside, and `transitions[a, b]` scores b after a."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores of shape (tag, token), given one row of feature ids per template."""
        scores = np.zeros((len(TAGS), features.shape[1]), self.emissions.dtype)
        for feature_ids in features:
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.emissions[tag - 1].take(feature_ids)
        return scores

    def viterbi(self, scores: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for all sequences, where `is_first` marks the start of each.

        If outside leads by more than any transitions could offset, it must be on the best path. Such tokens
        split the sequences into short ambiguous runs, and only those runs are decoded.
        """
        trans = self.transitions
        max_gain = [
            (trans[:, tag] - trans[:, OUTSIDE]).max()
            + (trans[tag] - trans[OUTSIDE]).max()
            for tag in TAGS
        ]
        ambiguous = np.flatnonzero(
            (scores[BEGIN] + max_gain[BEGIN] >= 0)
            | (scores[INSIDE] + max_gain[INSIDE] >= 0)
        )
        steps = _steps(is_first[ambiguous] | (np.diff(ambiguous, prepend=-2) > 1))
        path_scores = scores[:, ambiguous].T.astype(float)
        path_scores[steps[0]] += trans[OUTSIDE]
        for idx in steps[1:]:
            path_scores[idx] += (path_scores[idx - 1, :, None] + trans).max(axis=1)
        tags = np.full(scores.shape[1], OUTSIDE)
        next_tags = np.empty(0, np.int64)
        for idx in reversed(steps):
            next_tags = np.append(
                next_tags, np.full(len(idx) - len(next_tags), OUTSIDE)
            )
            tags[ambiguous[idx]] = next_tags = (
                path_scores[idx] + trans[:, next_tags].T
            ).argmax(axis=1)
        return tags

    def expectations(
        self, scores: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
        steps = _steps(is_first)
        trans = np.exp(self.transitions)
        unary = np.exp(scores - scores.max(axis=0)).T
        prev_forward = np.tile(np.eye(len(TAGS))[OUTSIDE], (len(unary), 1))
        forward = np.empty(unary.shape)
        for idx, next_idx in pairwise([*steps, steps[0][:0]]):
            forward[idx] = _normalise_rows(prev_forward[idx] @ trans * unary[idx])
            prev_forward[next_idx] = forward[next_idx - 1]
        backward = np.tile(trans[:, OUTSIDE], (len(unary), 1))
        for idx in reversed(steps[1:]):
            backward[idx - 1] = _normalise_rows(unary[idx] * backward[idx] @ trans.T)
        marginals = _normalise_rows(forward * backward)
        suffix = unary * backward
        counts = trans * (
            prev_forward.T
            @ (suffix / (prev_forward @ trans * suffix).sum(axis=1, keepdims=True))
        )
        counts[:, OUTSIDE] += marginals[np.roll(is_first, -1)].sum(axis=0)
        return marginals, counts


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    num_features: int,
    epochs: int = 50,
    l2: float = 0.05,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood. Feature ids must be below `num_features`.

    Resilient propagation (Rprop) gives each weight its own step size, which suits both rare and common features.
    """
    used_ids, dense_ids = np.unique(features, return_inverse=True)
    observed = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(observed, (np.where(is_first, OUTSIDE, np.roll(tags, 1)), tags), 1)
    np.add.at(observed, (tags[np.roll(is_first, -1)], OUTSIDE), 1)

    weights = np.zeros(2 * len(used_ids) + observed.size)
    model = Crf(
        weights[: -observed.size].reshape(2, -1),
        weights[-observed.size :].reshape(observed.shape),
    )
    step_size = np.full(len(weights), 0.1)
    direction = np.zeros(len(weights))
    for _ in range(epochs):
        marginals, expected = model.expectations(model.scores(dense_ids), is_first)
        errors = [
            np.tile(marginals[:, tag] - (tags == tag), len(dense_ids))
            for tag in (BEGIN, INSIDE)
        ]
        gradients = [
            np.bincount(dense_ids.ravel(), error, len(used_ids)) for error in errors
        ]
        sign = np.sign(
            np.concatenate([*gradients, (expected - observed).ravel()]) + l2 * weights
        )
        step_size = np.minimum(
            step_size
            * np.select([sign * direction > 0, sign * direction < 0], [1.2, 0.5], 1.0),
            1.0,
        )
        direction = np.where(sign * direction < 0, 0.0, sign)
        weights -= step_size * direction
    emissions = np.zeros((2, num_features), np.float32)
    emissions[:, used_ids] = model.emissions
    return Crf(emissions, model.transitions)


def _steps(is_first: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step across all sequences, with longer sequences first."""
    starts = np.flatnonzero(is_first)
    lengths = np.diff(starts, append=len(is_first))
    starts, num_active = starts[np.argsort(-lengths, kind="stable")], len(
        starts
    ) - np.cumsum(np.bincount(lengths))
    return [starts[:count] + step for step, count in enumerate(num_active[:-1])] or [
        starts
    ]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
