"""A character-level BiLSTM-CRF (Lample et al., 2016) that is trained on labelled spans and tags whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from citelake.llm import batches as B
from citelake.llm.pii import crf
from citelake.llm.pii.lstm import BiLstm
from citelake.llm.pii.patterns import Span
from citelake.llm.training import Adam

Example = tuple[str, Sequence[Span]]

# Only the scores in the middle of a window are used; adjacent windows score the CONTEXT characters on either side.
WINDOW = 512
CONTEXT = 40

TRAINING_WINDOW = 96

# Training clips transition scores and applies a margin loss to non-PII text, so pruning keeps decoding cheap.
_MAX_TRANSITION_SCORE = 3.0
_MARGIN_WEIGHT = 0.005

_WINDOWS_PER_BATCH = 400
_TRAINING_BATCH_SIZE = 64
_NON_ASCII_ID = 128

# Padding character fed to the network before and after each text.
_PADDING = "\n"


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), _NON_ASCII_ID
    ).astype(np.uint8)


@dataclass(frozen=True)
class Tagger:
    """PII tagger. Tag 0 is non-PII, tag ``1 + n`` continues a span of kind ``n``, and the last tag begins any span."""

    kinds: tuple[str, ...]
    network: BiLstm
    transitions: np.ndarray

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text as code point offsets, independently of the other texts in the batch.

        Overlapping windows are scored separately and merged into one lattice per text, in which each character takes
        its scores from the window with the most context around it. Viterbi decoding finds the best path through the
        whole lattice, so spans are never split or inconsistent at window boundaries.
        """
        lengths = np.array(list(map(len, texts)), np.int64)
        positions, scores = self._doubtful(
            _encode_chars(_PADDING.join(["", *texts, ""])), lengths
        )
        run_starts = np.flatnonzero(
            B.run_start_mask(positions - np.arange(len(positions)))
        )
        tags = crf.viterbi_decode(
            scores, np.diff(run_starts, append=len(positions)), self.transitions
        )
        positions = positions[tags > 0]
        tags = tags[tags > 0]

        is_begin = tags > len(self.kinds)
        run_starts = (
            B.run_start_mask(positions - np.arange(len(positions)))
            | is_begin
            | (B.run_start_mask(tags) & ~np.roll(is_begin, 1))
        )
        text_offsets = B.lengths_to_offsets(lengths + 1) + 1
        spans: list[list[Span]] = [[] for _ in texts]
        for first, last in zip(
            np.flatnonzero(run_starts), np.flatnonzero(np.roll(run_starts, -1))
        ):
            if not is_begin[last]:
                text_idx = np.searchsorted(text_offsets, positions[first], "right") - 1
                start, end = (
                    positions[[first, last]] - text_offsets[text_idx]
                ).tolist()
                spans[text_idx].append((self.kinds[tags[last] - 1], start, end + 1))
        return spans

    def _doubtful(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score every character and return the positions and scores of the PII candidates left after pruning."""
        stride = WINDOW - 2 * CONTEXT
        text_offsets = B.lengths_to_offsets(lengths + 1) + 1
        window_counts = -(-lengths // stride)
        text_idx = np.repeat(np.arange(len(lengths)), window_counts)
        core_starts = (
            text_offsets[text_idx]
            + B.concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )
        core_lengths = np.minimum(text_offsets[text_idx + 1] - 1 - core_starts, stride)
        margins = crf.pruning_margins(self.transitions)[1:, None]
        positions = [np.zeros(0, np.int64)]
        scores = [np.zeros((0, len(self.transitions)), np.float32)]
        by_length = np.argsort(-core_lengths, kind="stable")
        for start in range(0, len(by_length), _WINDOWS_PER_BATCH):
            windows = by_length[start : start + _WINDOWS_PER_BATCH]
            input_idx = (
                core_starts[windows]
                + np.arange(-CONTEXT, core_lengths[windows[0]] + CONTEXT)[:, None]
            )
            input_idx = np.clip(
                input_idx,
                text_offsets[text_idx[windows]] - 1,
                text_offsets[text_idx[windows] + 1] - 1,
            )
            lattice = self.network.scores(
                symbols[input_idx], core_lengths[windows] + 2 * CONTEXT
            )[CONTEXT:-CONTEXT]
            step, window = np.nonzero(
                [(row[1:] + margins).max(axis=0) > row[0] for row in lattice]
            )
            step, window = (
                index[step < core_lengths[windows[window]]] for index in (step, window)
            )
            positions.append(core_starts[windows[window]] + step)
            scores.append(lattice[step, :, window])
        order = np.argsort(np.concatenate(positions))
        return np.concatenate(positions)[order], np.concatenate(scores)[order]


def _build_training_windows(
    examples: Iterable[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    symbols, tags = [], []
    for text, spans in examples:
        symbols.append(_encode_chars(text + _PADDING * (-len(text) % TRAINING_WINDOW)))
        tags.append(np.zeros(len(symbols[-1]), np.int8))
        for kind, start, end in spans:
            tags[-1][start:end] = 1 + kinds.index(kind)
            tags[-1][start] = 1 + len(kinds)
    return np.concatenate(symbols).reshape(-1, TRAINING_WINDOW), np.concatenate(
        tags
    ).reshape(-1, TRAINING_WINDOW)


def train_tagger(
    examples: Iterable[Example],
    kinds: Sequence[str],
    hidden: int = 14,
    steps: int = 450,
) -> Tagger:
    """Train a tagger by maximizing CRF likelihood. Labelled (kind, start, end) spans need at least two characters."""
    symbols, tags = _build_training_windows(examples, kinds)
    rng = np.random.default_rng(0)
    network = BiLstm(_NON_ASCII_ID + 1, 7, hidden, len(kinds) + 2, rng)
    # Initialize each character class with similar embeddings, so rare characters behave like common ones.
    for char_class in (
        range(48, 58),
        range(65, 91),
        [*range(97, 123), _NON_ASCII_ID],
        range(32),
    ):
        network.embedding[char_class] = (
            network.embedding[char_class[0]] + 0.2 * network.embedding[char_class]
        )
    transitions = np.eye(len(kinds) + 2, dtype=np.float32)
    optimizer = Adam([*network.parameters, transitions])
    for step in range(steps):
        batch = rng.integers(len(symbols), size=_TRAINING_BATCH_SIZE)
        scores, backward = network.differentiate(symbols[batch].T)
        grad_scores, grad_transitions = crf.gradients(
            scores, transitions, tags[batch].T
        )
        grad_scores += _MARGIN_WEIGHT * crf.margin_gradient(
            scores, transitions, tags[batch].T
        )
        gradients = [*backward(grad_scores), grad_transitions]
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        optimizer.step(
            [gradient / max(norm, 1.0) for gradient in gradients],
            0.03 * min(1.0, 2 - 2 * step / steps),
        )
        np.clip(
            transitions, -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=transitions
        )
    return Tagger(tuple(kinds), network, transitions)
