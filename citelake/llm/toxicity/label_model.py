"""Generative model of votes, conditioned on a document's latent label.

Voters that match the same words have correlated errors, so assuming independence would double-count evidence.
Each voter is therefore conditioned on the label and one other voter. The dependency tree (Chow and Liu, 1968) and
the conditional vote probabilities are estimated jointly by expectation maximization.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from citelake.llm.training import softmax

UNLABELLED = -1

# Pseudocounts for expected voter behaviour: rows are (clean, toxic), columns are (abstains, fires).
_PRIOR_COUNTS = np.array([[0.99, 0.01], [0.1, 0.1]])


@dataclass(frozen=True)
class LabelModel:
    """Chow-Liu tree with vote probabilities ``rates[label, voter, parent_vote, vote]``; the root is its own parent."""

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior toxicity probability for each row of votes."""
        votes = votes.astype(np.intp)
        log_likelihoods = np.log(self.rates)[
            :, np.arange(votes.shape[1]), votes[:, self.parents], votes
        ].sum(axis=2)
        return softmax(
            log_likelihoods.T + np.log([1 - self.prevalence, self.prevalence])
        )[:, 1]


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, tolerance: float = 1e-5
) -> LabelModel:
    """Fit the model to distinct rows of ``votes``, weighted by ``counts``. Known ``labels`` are held fixed.

    A voter's accuracy is its precision: the probability that it is correct when it fires. Correlations are the
    residual correlations after conditioning on the label.
    """
    toxic_probs = np.where(labels == UNLABELLED, 1 - 0.7 ** votes.sum(axis=1), labels)
    seen_trees: list[tuple[int, ...]] = []
    while True:
        model = _m_step(votes, counts, toxic_probs, seen_trees)
        previous_probs = toxic_probs
        toxic_probs = np.where(labels == UNLABELLED, model.posterior(votes), labels)
        if counts @ np.abs(toxic_probs - previous_probs) <= tolerance * counts.sum():
            return model


def _m_step(
    votes: np.ndarray,
    counts: np.ndarray,
    toxic_probs: np.ndarray,
    seen_trees: list[tuple[int, ...]],
) -> LabelModel:
    num_voters = votes.shape[1]
    voter_ids = np.arange(num_voters)
    weights = np.stack([1 - toxic_probs, toxic_probs]) * counts
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    joint = np.stack([(one_hot.T * weight) @ one_hot for weight in weights]).reshape(
        2, num_voters, 2, num_voters, 2
    )
    marginals = (weights @ one_hot).reshape(2, num_voters, 2)
    totals = weights.sum(axis=1) + 1e-12
    independent = np.einsum("yia,yjb,y->yiajb", marginals, marginals, 1 / totals)
    mutual_info = (joint * np.log((joint + 1e-12) / (independent + 1e-12))).sum(
        axis=(0, 2, 4)
    )
    # Never revisit a tree, so the search cannot oscillate indefinitely.
    if (tree := _maximum_spanning_tree(mutual_info)) not in seen_trees:
        seen_trees.append(tree)
    parents = np.array(seen_trees[-1])

    vote_counts = joint[:, parents, :, voter_ids].transpose(1, 0, 2, 3)
    vote_counts[:, 0] = marginals[:, 0, None]
    vote_counts += _PRIOR_COUNTS[:, None, None]
    covariance = (joint - independent)[:, :, 1, :, 1].sum(axis=0)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    positive_counts = marginals[:, :, 1] + _PRIOR_COUNTS[:, 1:]
    return LabelModel(
        prevalence=float(
            (totals[1] + _PRIOR_COUNTS[1].sum()) / (totals.sum() + _PRIOR_COUNTS.sum())
        ),
        parents=parents,
        rates=vote_counts / vote_counts.sum(axis=3, keepdims=True),
        accuracies=positive_counts[1] / positive_counts.sum(axis=0),
        correlations=covariance / np.outer(std, std),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> tuple[int, ...]:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = [0] * len(weights)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        parent, child = divmod(
            int(np.where(in_tree[:, None] & ~in_tree, weights, -np.inf).argmax()),
            len(weights),
        )
        parents[child], in_tree[child] = parent, True
    return tuple(parents)
