"""A generative label model that turns noisy labelling function votes into posterior labels (Ratner et al., 2016).

The true label is latent. Given the label, whether a labelling function (LF) fires depends on at most one
other LF. These dependencies form the tree with maximum conditional mutual information (Chow and Liu, 1968),
so correlated LFs are not double-counted. Expectation maximisation fits the tree and the firing rates from
the document count of each vote pattern.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickweave.llm.linear import sigmoid

NUM_ITERATIONS = 100
REDUNDANCY_THRESHOLD = 0.9
SMOOTHING = 0.5


class LabelModel(NamedTuple):
    """`joint[label, i, j, a, b]` is the joint probability of the label, LF `i` in state `a` and LF `j` in state `b`.

    `parents` gives each LF's parent in the dependency tree. The root is its own parent.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a binary vote matrix with one column per LF."""
        lf_idx = np.arange(len(self.parents))
        pair_prob = self.joint[:, lf_idx, self.parents]
        conditional_prob = pair_prob / pair_prob.sum(axis=2, keepdims=True)
        log_prob = np.log(
            np.where(
                (lf_idx == self.parents)[:, None, None], pair_prob, conditional_prob
            )
        )
        return sigmoid(
            (log_prob[1] - log_prob[0])[lf_idx, votes, votes[:, self.parents]].sum(
                axis=1
            )
        )

    def accuracies(self, lf_labels: np.ndarray) -> np.ndarray:
        """Return, for each LF, the probability that its label in `lf_labels` is correct when it fires."""
        lf_idx = np.arange(len(self.parents))
        fire_prob = self.joint[:, lf_idx, lf_idx, 1, 1]
        return fire_prob[lf_labels, lf_idx] / fire_prob.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditional on the label."""
        p_ij = self.joint[..., 1, 1]
        p_i = self.joint[..., 1, :].sum(axis=3)
        p_j = self.joint[..., 1].sum(axis=3)
        covariance = (p_ij - p_i * p_j / self.joint.sum(axis=(3, 4))).sum(axis=0)
        std = np.sqrt(np.diag(covariance).clip(1e-12))
        return covariance / np.outer(std, std)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    lf_labels: np.ndarray,
    gold_labels: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns, weighted by their `counts`.

    LF `i` votes for `lf_labels[i]`, which is used to initialise EM by majority vote. `gold_labels` holds
    each row's true label, or NaN if it is unlabelled. All rows may be unlabelled.
    """
    states = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * len(lf_labels))
        .astype(float)
    )
    posterior = _weighted_majority_vote(votes, counts, lf_labels)
    for _ in range(NUM_ITERATIONS):
        posterior = np.where(np.isnan(gold_labels), posterior, gold_labels)
        joint = np.array(
            [
                _count_state_pairs(states, counts * prob)
                for prob in (1 - posterior, posterior)
            ]
        )
        joint /= joint[:, 0, 0].sum()
        model = LabelModel(joint, _build_dependency_tree(joint))
        posterior = model.posterior(votes)
    return model


def _weighted_majority_vote(
    votes: np.ndarray, counts: np.ndarray, lf_labels: np.ndarray
) -> np.ndarray:
    """Take a majority vote in which redundant LFs share one vote, so EM does not mistake them for the true label."""
    intersection = (votes.T * counts) @ votes
    union = np.diag(intersection)[:, None] + np.diag(intersection) - intersection
    weights = (2 * lf_labels - 1) / (intersection >= REDUNDANCY_THRESHOLD * union).sum(
        axis=1
    )
    return (votes @ weights > 1e-9).astype(float)


def _count_state_pairs(states: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts of the states of each LF pair, smoothed towards independence."""
    num_lfs = states.shape[1] // 2
    marginals = (weights @ states + SMOOTHING / 2) / (weights.sum() + SMOOTHING)
    counts = (states.T * weights) @ states + SMOOTHING * np.outer(marginals, marginals)
    return counts.reshape(num_lfs, 2, num_lfs, 2).transpose(0, 2, 1, 3)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    independent = joint.sum(axis=3, keepdims=True) * joint.sum(axis=4, keepdims=True)
    mutual_info = (
        joint * np.log(joint * joint.sum(axis=(3, 4), keepdims=True) / independent)
    ).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), np.int64)
    is_in_tree = np.arange(len(mutual_info)) == 0
    while not is_in_tree.all():
        edge_weights = np.where(is_in_tree[:, None] & ~is_in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], is_in_tree[child] = parent, True
    return parents
