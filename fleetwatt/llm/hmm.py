"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989).

Sequences are batched: time step ``t`` processes symbol ``t`` of every sequence that is long enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from fleetwatt.llm import ragged

# Additive smoothing for the expected counts, so that no sequence has zero probability.
_PSEUDO_COUNT = 0.01


@dataclass(frozen=True)
class Hmm:
    """A hidden Markov model with discrete emissions.

    The parameters are ``initial[state]``, ``transition[state, next state]`` and
    ``emission[symbol, state]``. Expected counts stack the same three blocks row-wise in one matrix.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Hmm:
        """Estimate the model parameters from expected counts (M-step)."""
        n_states = counts.shape[1]
        initial, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + n_states]
        )
        return cls(
            initial[0] / initial.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    @classmethod
    def seeded(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> Hmm:
        """Initialize a model with strong self-transitions and randomly perturbed symbol counts."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_counts), n_states)
        )
        transition = 1 + 50 * n_states * np.eye(n_states)
        return cls.from_counts(
            np.vstack([np.ones(n_states), transition, symbol_counts[:, None] * noise])
        )

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        observations, sequence_ids, step_offsets = _pack_sequences(symbols, lengths)
        scales = self._forward(self.emission.take(observations, axis=0), step_offsets)
        return np.bincount(sequence_ids, np.log10(scales), len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts for a batch (E-step). Counts can be summed across batches."""
        observations, _, step_offsets = _pack_sequences(symbols, lengths)
        likelihoods = self.emission.take(observations, axis=0)
        state_probs = likelihoods.copy()
        likelihoods /= self._forward(state_probs, step_offsets)[:, None]
        transition_weights = np.zeros_like(self.transition)
        for step in range(len(step_offsets) - 2, 0, -1):
            step_likelihoods = likelihoods[step_offsets[step] : step_offsets[step + 1]]
            prev_slice = slice(
                step_offsets[step - 1], step_offsets[step - 1] + len(step_likelihoods)
            )
            transition_weights += state_probs[prev_slice].T @ step_likelihoods
            beta = step_likelihoods @ self.transition.T
            state_probs[prev_slice] *= beta
            likelihoods[prev_slice] *= beta
        emission_counts = [
            np.bincount(observations, posterior, len(self.emission))
            for posterior in state_probs.T
        ]
        initial_counts = state_probs[: step_offsets[1]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(self, state_probs: np.ndarray, step_offsets: list[int]) -> np.ndarray:
        """Convert emissions to scaled forward probabilities in place; return the scale factors."""
        scales = np.empty(len(state_probs))
        ones = np.ones(len(self.initial))
        predicted = self.initial[None, :]
        for start, stop in pairwise(step_offsets):
            alpha = state_probs[start:stop]
            alpha *= predicted[: stop - start]
            alpha /= np.dot(alpha, ones, out=scales[start:stop])[:, None]
            predicted = np.dot(alpha, self.transition)
        return scales


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return symbols, sequence ids and step offsets in time-major order, longest sequence first."""
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[
        ragged.concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    ]
    positions = ragged.lengths_to_offsets(lengths)[
        sequence_ids
    ] + ragged.lengths_to_segment_ids(batch_sizes)
    return (
        symbols[positions].astype(np.int64),
        sequence_ids,
        ragged.lengths_to_offsets(batch_sizes).tolist(),
    )
