"""A hidden Markov model over integer symbols, trained with Baum-Welch on a DataFrame of sequences.

Each iteration computes expected counts per partition and sums them to re-estimate the model. Within
a task, each time step is vectorized across all sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from burstwatch.llm.arrays import (
    Batches,
    lengths_to_offsets,
    portions,
    positions_within_segments,
    flatten_text_bytes,
)
from burstwatch.llm.totals import tree_aggregate_counts

SYMBOL_DTYPE = np.dtype("<u2")
# Training restarts the chain after this many symbols, so long texts can be processed in parallel.
SEGMENT_LENGTH = 256
_CHUNK_SYMBOLS = 2**18
# Initialize with a high self-transition probability so states learn passage-level patterns first.
_SELF_TRANSITION_PROB = 0.95


@dataclass(frozen=True, eq=False)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial-state, transition and emission probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(
        cls, background: np.ndarray, n_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model by randomly perturbing the background distribution for each state."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(background), n_states)
        )
        transition = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalize_counts(background[:, None] * noise, 0),
        )

    def improved(
        self, sequences: DataFrame, prior_counts: np.ndarray
    ) -> HiddenMarkovModel:
        """Return the updated model after one Baum-Welch iteration.

        ``sequences`` must have a binary ``symbols`` column of ``SYMBOL_DTYPE`` values. Smoothing
        adds ``prior_counts`` to each state's emission counts and 1 to each transition count.
        """
        n_symbols, n_states = self.emission.shape
        counts = tree_aggregate_counts(
            sequences, self._count_into, (1 + n_states + n_symbols, n_states)
        )
        initial, transition, emission = np.split(counts, [1, 1 + n_states])
        return HiddenMarkovModel(
            _normalize_counts(initial[0] + 1, 0),
            _normalize_counts(transition + 1, 1),
            _normalize_counts(emission + prior_counts[:, None], 0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence concatenated in ``symbols``."""
        symbols, sequence_ids, steps = _to_time_major(symbols, lengths)
        _, scales = self._forward(symbols, steps)
        return np.bincount(sequence_ids, np.log10(scales), minlength=len(lengths))

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm, one column per state.

        The result stacks one row of initial counts, one row of transition counts per source state,
        and one row of emission counts per symbol.
        """
        symbols, _, steps = _to_time_major(symbols, lengths)
        posterior, scales = self._forward(symbols, steps)
        transition_weights = np.zeros_like(self.transition)
        weighted_beta = posterior[:0]
        for step in reversed(steps):
            # Sequences are sorted longest first, so those that continue past this step come first.
            continuing = posterior[step][: len(weighted_beta)]
            transition_weights += continuing.T @ weighted_beta
            beta = weighted_beta @ self.transition.T
            continuing *= beta
            weighted_beta = (
                self.emission.take(symbols[step], axis=0) / scales[step, None]
            )
            weighted_beta[: len(beta)] *= beta
        emission_counts = [
            np.bincount(symbols, weights, len(self.emission)) for weights in posterior.T
        ]
        initial_counts = posterior[steps[0]].sum(axis=0)
        return np.vstack(
            [
                initial_counts,
                transition_weights * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _count_into(self, counts: np.ndarray, batches: Batches) -> None:
        for chunk in portions(
            batches, "symbols", _CHUNK_SYMBOLS * SYMBOL_DTYPE.itemsize
        ):
            data, offsets = flatten_text_bytes(chunk["symbols"])
            lengths = np.diff(offsets) // SYMBOL_DTYPE.itemsize
            n_segments = -(-lengths // SEGMENT_LENGTH)
            remaining = (
                np.repeat(lengths, n_segments)
                - positions_within_segments(n_segments) * SEGMENT_LENGTH
            )
            counts += self.expected_counts(
                data.view(SYMBOL_DTYPE), np.minimum(remaining, SEGMENT_LENGTH)
            )

    def _forward(
        self, symbols: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning filtered state probabilities and scaling factors.

        Each scaling factor is the probability of a symbol given the preceding symbols.
        """
        alphas = self.emission.take(symbols, axis=0)
        scales = np.empty(len(symbols))
        predicted = self.initial[None]
        ones = np.ones(len(self.initial))
        for step in steps:
            alpha = alphas[step]
            alpha *= predicted[: len(alpha)]
            alpha /= np.dot(alpha, ones, out=scales[step])[:, None]
            predicted = alpha.dot(self.transition)
        return alphas, scales


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[slice]]:
    """Return the symbols in time-major order, their sequence indices, and a slice per time step."""
    n_active = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    sequence_ids = np.argsort(-lengths, kind="stable")[
        positions_within_segments(n_active)
    ]
    positions = lengths_to_offsets(lengths)[sequence_ids] + np.repeat(
        np.arange(len(n_active)), n_active
    )
    steps = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(n_active).tolist())
    ]
    return symbols[positions].astype(np.intp), sequence_ids, steps


def _normalize_counts(counts: np.ndarray, axis: int) -> np.ndarray:
    return counts / counts.sum(axis=axis, keepdims=True)
