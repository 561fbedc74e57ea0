"""A small bidirectional LSTM that computes tag scores for every symbol in a batch of sequences.

The batch dimension is the last axis, so each gate is one contiguous block.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np


class BiLstm:
    """Bidirectional LSTM with the two directions stacked, so the same array operations update both."""

    def __init__(
        self,
        vocab_size: int,
        embedding_dim: int,
        hidden: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> None:
        self.embedding = rng.normal(0, 0.7, (vocab_size, embedding_dim)).astype(
            np.float32
        )
        # Rows: input, forget and output gates, then the candidate. Columns: hidden state, embedding, bias.
        self.gates = rng.normal(
            0, 0.2, (2, 4 * hidden, hidden + embedding_dim + 1)
        ).astype(np.float32)
        self.gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 1.5, hidden)
        self.output = rng.normal(0, 0.2, (2, num_tags, hidden)).astype(np.float32)
        self.bias = np.zeros((num_tags, 1), np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.embedding, self.gates, self.output, self.bias]

    def _advance(self, inputs: np.ndarray, cell: np.ndarray, gates: np.ndarray) -> None:
        """Run one time step in place: fill ``gates``, update ``cell``, and update the hidden state rows of ``inputs``."""
        hidden = cell.shape[1]
        state = inputs[:, :hidden]
        sigmoid_gates = gates[:, : 3 * hidden]
        np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
        # A sigmoid is a scaled and shifted tanh, so one tanh call covers all four blocks.
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        cell *= gates[:, hidden : 2 * hidden]
        cell += np.multiply(gates[:, :hidden], gates[:, 3 * hidden :], out=state)
        np.tanh(cell, out=state)
        state *= gates[:, 2 * hidden : 3 * hidden]

    def scores(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray | None = None,
        trace: list | None = None,
    ) -> np.ndarray:
        """Return scores of shape (step, tag, batch) for ``symbols`` of shape (step, batch).

        If ``lengths`` is given, it must be in descending order, and padding beyond a sequence's length does not
        affect its scores. ``trace`` collects the activations needed for backpropagation.
        """
        (steps, batch_size), (_, num_tags, hidden) = symbols.shape, self.output.shape
        embedded = self.embedding.take(symbols, axis=0).transpose(0, 2, 1)
        dims = self.gates.shape[2], hidden, 4 * hidden
        inputs, cell, gates = (
            np.zeros((2, dim, batch_size), self.gates.dtype) for dim in dims
        )
        # For each step, the number of sequences whose last symbol the backward direction has reached.
        num_active = (
            [batch_size] * steps
            if lengths is None
            else np.searchsorted(-lengths, np.arange(-steps, 0), "right")
        )
        inputs[:, -1] = 1
        scores = np.empty((steps, num_tags, batch_size), self.gates.dtype)
        scores[:] = self.bias
        for step in range(steps):
            if step and num_active[step] > num_active[step - 1]:
                newly_active = slice(num_active[step - 1], num_active[step])
                inputs[1, :hidden, newly_active] = cell[1, :, newly_active] = 0
            inputs[0, hidden:-1], inputs[1, hidden:-1] = (
                embedded[step],
                embedded[-1 - step],
            )
            snapshot = trace is not None and (inputs.copy(), cell.copy())
            self._advance(inputs, cell, gates)
            if snapshot:
                trace.append((*snapshot, gates.copy(), np.tanh(cell)))
            forward_scores, backward_scores = self.output @ inputs[:, :hidden]
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def differentiate(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], list[np.ndarray]]]:
        """Return the scores and a function that backpropagates their gradient through time to the parameters."""
        trace: list = []
        return self.scores(symbols, trace=trace), partial(
            self._backward, symbols, trace
        )

    def _backward(
        self, symbols: np.ndarray, trace: list, grad_scores: np.ndarray
    ) -> list[np.ndarray]:
        hidden, (vocab_size, embedding_dim) = self.output.shape[2], self.embedding.shape
        grad_gate_weights = np.zeros_like(self.gates)
        grad_output_weights = np.zeros_like(self.output)
        grad_embedded = np.zeros((embedding_dim, *symbols.shape), grad_scores.dtype)
        grad_gates = np.empty_like(trace[0][2])
        grad_state = 0
        grad_cell = 0
        blocks = [
            np.s_[:, start : start + hidden] for start in range(0, 4 * hidden, hidden)
        ]
        for step in range(len(symbols) - 1, -1, -1):
            inputs, prev_cell, gates, tanh_cell = trace[step]
            input_gate, forget_gate, output_gate, candidate = (
                gates[block] for block in blocks
            )
            state = output_gate * tanh_cell
            grad_step_scores = grad_scores[[step, -1 - step]]
            grad_output_weights += grad_step_scores @ state.mT
            grad_state = grad_state + self.output.mT @ grad_step_scores
            grad_cell = grad_cell + grad_state * (output_gate - state * tanh_cell)
            grad_candidate = grad_cell * input_gate
            grad_cell = grad_cell * forget_gate
            grad_gates[blocks[0]], grad_gates[blocks[1]] = (
                grad_candidate * candidate,
                grad_cell * prev_cell,
            )
            grad_gates[blocks[2]], grad_gates[blocks[3]] = (
                grad_state * state,
                grad_candidate - grad_gates[blocks[0]] * candidate,
            )
            grad_gates[:, : 3 * hidden] *= 2 - 2 * gates[:, : 3 * hidden]
            grad_gate_weights += grad_gates @ inputs.mT
            grad_inputs = self.gates.mT @ grad_gates
            grad_state = grad_inputs[:, :hidden]
            grad_embedded[:, step] += grad_inputs[0, hidden:-1]
            grad_embedded[:, -1 - step] += grad_inputs[1, hidden:-1]
        grad_embedding = np.transpose(
            [
                np.bincount(symbols.ravel(), column.ravel(), vocab_size)
                for column in grad_embedded
            ]
        )
        return [
            grad_embedding,
            grad_gate_weights,
            grad_output_weights,
            grad_scores.sum(axis=(0, 2))[:, None],
        ]
