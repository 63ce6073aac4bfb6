"""Scaled forward-backward algorithm for hidden Markov models, vectorized across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripmill.llm.text_arrays import (
    bounded_slices,
    expand_run_indices,
    sizes_to_offsets,
)

SYMBOLS_PER_BATCH = 1 << 17


class _PackedSequences(NamedTuple):
    """Time-major sequences, sorted longest first so those active at each step form a prefix."""

    sequence: np.ndarray
    symbols: np.ndarray
    steps: list[slice]


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[_PackedSequences]:
    """Batch non-empty sequences by length so that each time step can be vectorized."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_slice in bounded_slices(lengths[longest_first], SYMBOLS_PER_BATCH):
        batch_indices = longest_first[batch_slice]
        active_counts = (
            len(batch_indices) - np.cumsum(np.bincount(lengths[batch_indices]))[:-1]
        )
        step, rank = expand_run_indices(active_counts)
        bounds = sizes_to_offsets(active_counts).tolist()
        sequence_idx = batch_indices[rank]
        steps = list(map(slice, bounds, bounds[1:]))
        yield _PackedSequences(
            sequence_idx, symbols[offsets[sequence_idx] + step], steps
        )


class HiddenMarkovModel(NamedTuple):
    """HMM parameters, stored as probabilities or counts.

    Indexed as ``initial[state]``, ``transition[state, next_state]`` and
    ``emission[symbol, state]``.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_vector(cls, vector: np.ndarray, num_states: int) -> "HiddenMarkovModel":
        """Build a model from views into a flat parameter vector.

        The vector has length ``(1 + num_states + num_symbols) * num_states``.
        """
        rows = vector.reshape(-1, num_states)
        return cls(rows[0], rows[1 : num_states + 1], rows[num_states + 1 :])

    def _forward(self, emission_probs: np.ndarray, steps: list[slice]) -> np.ndarray:
        """Run the forward pass, overwriting ``emission_probs`` with filtered state distributions.

        Returns each step's scaling factor: the probability of its symbol given the preceding ones.
        """
        scales = np.empty((len(emission_probs), 1), emission_probs.dtype)
        ones = np.ones((len(self.initial), 1), emission_probs.dtype)
        prior = np.broadcast_to(self.initial, emission_probs[steps[0]].shape)
        for step in steps:
            alpha = emission_probs[step]
            alpha *= prior[: len(alpha)]
            alpha /= np.dot(alpha, ones, out=scales[step])
            prior = alpha.dot(self.transition)
        return scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        totals = np.zeros(len(offsets) - 1)
        for batch in _pack_sequences(symbols, offsets):
            scales = self._forward(
                self.emission.take(batch.symbols, axis=0), batch.steps
            )
            totals += np.bincount(batch.sequence, np.log10(scales[:, 0]), len(totals))
        return totals

    def add_expected_counts(
        self, symbols: np.ndarray, offsets: np.ndarray, counts: "HiddenMarkovModel"
    ) -> None:
        """Add the expected initial, transition and emission counts to ``counts`` (the E-step)."""
        transition_transposed = np.ascontiguousarray(self.transition.T)
        for batch in _pack_sequences(symbols, offsets):
            evidence = self.emission.take(batch.symbols, axis=0)
            alpha = evidence.copy()
            evidence /= self._forward(alpha, batch.steps)
            beta = np.ones_like(alpha)
            prev_alpha = np.zeros_like(alpha)
            for prev_step, step in zip(batch.steps[-2::-1], batch.steps[::-1]):
                step_evidence = evidence[step]
                step_evidence *= beta[step]
                prev_rows = slice(prev_step.start, prev_step.start + len(step_evidence))
                np.dot(step_evidence, transition_transposed, out=beta[prev_rows])
                prev_alpha[step] = alpha[prev_rows]
            alpha *= beta
            counts.initial[:] += alpha[batch.steps[0]].sum(axis=0)
            counts.transition[:] += self.transition * (prev_alpha.T @ evidence)
            for state, posterior in enumerate(alpha.T):
                emission_counts = np.bincount(
                    batch.symbols, posterior, len(self.emission)
                )
                counts.emission[:, state] += emission_counts
