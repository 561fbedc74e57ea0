"""Linear-chain conditional random field. Tag 0 is the background tag and the start and end state of every sequence."""

from __future__ import annotations

import numpy as np

from citelake.llm.batches import lengths_to_offsets


def gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients for ``scores`` and ``transitions`` using forward-backward.

    ``tags`` has shape (step, sequence) and ``scores`` has shape (step, tag, sequence). ``transitions[a, b]`` is the
    score of a transition from tag a to tag b.
    """
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward, backward = np.zeros((2, len(scores) + 1, *scores.shape[1:]))
    forward[0, 0] = backward[-1, 0] = 1
    for step in range(len(scores)):
        alpha = (exp_transitions.T @ forward[step]) * exp_emissions[step]
        beta = (exp_transitions @ backward[-1 - step]) * exp_emissions[-1 - step]
        forward[step + 1], backward[-2 - step] = alpha / alpha.sum(
            axis=0
        ), beta / beta.sum(axis=0)
    marginals = (exp_transitions.T @ forward) * backward
    normalizers = marginals.sum(axis=1, keepdims=True)
    transition_grad = exp_transitions * np.tensordot(
        forward, backward / normalizers, ((0, 2), (0, 2))
    )
    gold_path = np.pad(tags, ((1, 1), (0, 0)))
    np.subtract.at(transition_grad, (gold_path[:-1], gold_path[1:]), 1)
    score_grad = (marginals / normalizers)[:-1] - (
        tags[:, None] == np.arange(len(exp_transitions))[:, None]
    )
    return score_grad.astype(scores.dtype), transition_grad.astype(scores.dtype)


def pruning_margins(transitions: np.ndarray) -> np.ndarray:
    """Return the margin by which the background must outscore each tag to win regardless of the neighbouring tags.

    Where the background exceeds this margin for every tag, it is on the best path and decoding can skip the position.
    """
    return (transitions - transitions[:, :1]).max(axis=0) + (
        transitions - transitions[:1]
    ).max(axis=1)


def margin_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Compute the hinge loss gradient for background positions that do not exceed :func:`pruning_margins` by 1."""
    violates_margin = (
        scores + pruning_margins(transitions)[:, None] + 1 > scores[:, :1]
    ) & (tags[:, None] == 0)
    gradient = violates_margin.astype(scores.dtype)
    gradient[:, 0] = -gradient[:, 1:].sum(axis=1)
    return gradient


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags for a batch of concatenated non-empty sequences. ``scores`` has shape (position, tag)."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    backpointers = np.zeros(scores.shape, np.int8)
    tags = np.zeros(len(scores), np.int8)
    best_scores = (transitions[0] + scores[starts]).astype(float)
    for step, count in enumerate(active_counts[1:].tolist(), 1):
        path_scores = best_scores[:count, :, None] + transitions
        positions = starts[:count] + step
        backpointers[positions], best_scores[:count] = (
            path_scores.argmax(axis=1),
            path_scores.max(axis=1) + scores[positions],
        )
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step in range(len(active_counts) - 1, -1, -1):
        positions = starts[: active_counts[step]] + step
        tags[positions] = current_tags[: len(positions)]
        current_tags[: len(positions)] = backpointers[positions, tags[positions]]
    return tags
