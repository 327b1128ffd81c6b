"""Forward-backward algorithm for linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001)."""

from itertools import pairwise

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_MIN_SCORE = (
    -30
)  # Relative to a position's best label; prevents path probabilities from underflowing in float32


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal label probabilities and the expected transition counts over all sequences.

    ``scores`` has one row of label scores per position, and ``offsets`` splits the rows into sequences. The
    computation is vectorized across sequences: positions are packed in time-major order, longest sequence first.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_row_indices(offsets)
    timesteps = np.arange(len(scores)) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(timesteps))
    packed_indices = (
        step_offsets[timesteps] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    step_ranges = list(pairwise(step_offsets.tolist()))

    emissions = np.empty(scores.shape, np.float32)
    emissions[packed_indices] = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_SCORE)
    )
    transition_potentials = np.exp(transitions - transitions.max()).astype(np.float32)
    ones = np.ones((len(transition_potentials), 1), np.float32)

    forward = emissions.copy()
    for (prev_start, _), (start, end) in pairwise(step_ranges):
        current = forward[start:end]
        current *= (
            forward[prev_start : prev_start + end - start] @ transition_potentials
        )
        current /= current @ ones

    backward = np.ones_like(forward)
    expected_transitions = np.zeros(transition_potentials.shape)
    for (start, end), (prev_start, _) in pairwise(reversed(step_ranges)):
        prev_slice = slice(prev_start, prev_start + end - start)
        weighted_backward = emissions[start:end] * backward[start:end]
        message = weighted_backward @ transition_potentials.T
        normalizer = (forward[prev_slice] * message) @ ones
        backward[prev_slice] = message / normalizer
        expected_transitions += forward[prev_slice].T @ (weighted_backward / normalizer)

    forward *= backward
    forward /= forward @ ones
    return forward[packed_indices], expected_transitions * transition_potentials
