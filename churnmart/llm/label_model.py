"""A generative label model that turns noisy, correlated labelling functions into probabilities.

Given the latent label, each labelling function (LF) fires with a probability that depends on one
other LF. Those dependencies form the tree that maximises conditional mutual information (Chow and
Liu, 1968), so correlated LFs are not double-counted. Expectation maximisation fits the tree and its
probabilities jointly. Known labels constrain the fit, but are optional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SMOOTHING = 0.02
MAX_ITERATIONS = 200

# Weight of the initial estimate in each unlabelled row's label probability. LFs that always fire
# together fit either label equally well, so without it the fit could drift between the two.
PRIOR_WEIGHT = 0.05

# Cap on the total weight of unlabelled rows, as an equivalent number of labelled rows. The model is
# only approximate, so too much unlabelled data would bias the inferred labels (Nigam et al., 2000).
UNLABELLED_WEIGHT = 1000


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of labelling function (LF) votes.

    `chances[y, j, a, b]` is the probability that LF j votes b given that the label is y and LF
    `parents[j]` votes a. `accuracies[j]` is the fraction of positive labels where LF j fires.
    """

    prior: np.ndarray
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_accuracies: np.ndarray,
    ) -> LabelModel:
        """Fit on distinct rows of 0/1 `votes`, their `counts` and `labels` (NaN if unknown).

        `initial_accuracies` holds the starting estimate of each LF's accuracy.
        """
        is_unlabelled = np.isnan(labels)
        counts = counts * np.where(
            is_unlabelled, 1, max(counts[is_unlabelled].sum() / UNLABELLED_WEIGHT, 1)
        )
        probs = initial_probs = np.where(
            is_unlabelled,
            1 - 0.999 * np.prod(1 - votes * initial_accuracies, axis=1),
            labels,
        )
        for _ in range(MAX_ITERATIONS):
            model = cls._maximise(votes, np.stack([1 - probs, probs]) * counts)
            updated_probs = PRIOR_WEIGHT * initial_probs + (
                1 - PRIOR_WEIGHT
            ) * model.posterior(votes)
            previous_probs = probs
            probs = np.where(is_unlabelled, updated_probs, labels)
            if np.allclose(previous_probs, probs, atol=1e-4):
                break
        return model

    @classmethod
    def _maximise(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        n_rows, n_lfs = votes.shape
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(n_rows, 2 * n_lfs)
        joint_counts = (
            np.stack([(one_hot.T * weight) @ one_hot for weight in weights]) + SMOOTHING
        )
        # Indexed by label, first LF, second LF, first vote and second vote.
        joint_counts = joint_counts.reshape(2, n_lfs, 2, n_lfs, 2).transpose(
            0, 1, 3, 2, 4
        )
        conditionals = joint_counts / joint_counts.sum(axis=4, keepdims=True)
        marginals = joint_counts.sum(axis=3, keepdims=True) / joint_counts.sum(
            axis=(3, 4), keepdims=True
        )
        parents = _maximum_spanning_tree(
            (joint_counts * np.log(conditionals / marginals)).sum((0, 3, 4))
        )
        vote_probs = conditionals[:, parents, np.arange(n_lfs)]
        vote_probs[:, 0] = marginals[:, 0, 0]
        class_counts = weights.sum(axis=1) + SMOOTHING
        vote_counts = weights @ votes + SMOOTHING
        return cls(
            class_counts / class_counts.sum(),
            parents,
            vote_probs,
            vote_counts[1] / vote_counts.sum(axis=0),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each row of votes."""
        vote_probs = self.chances[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ]
        log_joint = np.log(self.prior)[:, None] + np.log(vote_probs).sum(axis=2)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm from node 0)."""
    parents = np.zeros(len(edge_weights), int)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
