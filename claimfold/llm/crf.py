"""Forward-backward inference in a linear-chain conditional random field (Lafferty et al., 2001).

Sequences are concatenated into one chain whose state resets at the start of each sequence.
Scores and probabilities are arrays of shape ``(n_labels, n_positions)``.
"""

import math
from typing import NamedTuple

import numpy as np

_LANE_LENGTH = 128
_TOLERANCE = 1e-12


class Posterior(NamedTuple):
    """Marginal label probabilities at each position and expected transition counts."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> Posterior:
    """Compute the posterior from log scores; ``is_start`` marks each sequence's first position."""
    potentials = np.exp(scores - scores.max(axis=0))
    transition_weights = np.exp(transitions)
    forward = _compute_messages(potentials, transition_weights, is_start) * potentials
    backward = _compute_messages(
        potentials[:, ::-1], transition_weights.T, np.roll(is_start, -1)[::-1]
    )[:, ::-1]
    marginals = forward * backward

    left = forward[:, :-1]
    right = (backward * potentials)[:, 1:]
    scale = ~is_start[1:] / (left * (transition_weights @ right)).sum(axis=0)
    return Posterior(
        marginals / marginals.sum(axis=0),
        transition_weights * ((left * scale) @ right.T),
    )


def _compute_messages(
    potentials: np.ndarray, transition_weights: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Return the incoming message at each position from the positions before it.

    The chain is split into fixed-length lanes and vectorized across them, so a very long text does
    not need one array operation per word. Each iteration initializes a lane with the preceding
    lane's outgoing message from the previous iteration, until these boundary messages converge.
    """
    n_labels, n_positions = potentials.shape
    n_lanes = math.ceil(n_positions / _LANE_LENGTH)
    padding = n_lanes * _LANE_LENGTH - n_positions
    padded = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    potentials_by_step = (
        padded.reshape(n_labels, n_lanes, _LANE_LENGTH).transpose(2, 0, 1).copy()
    )
    reset_mask = np.pad(is_start, (0, padding)).reshape(n_lanes, _LANE_LENGTH).T.copy()

    messages = np.empty_like(potentials_by_step)
    incoming = np.ones((n_labels, n_lanes))
    for _ in range(n_lanes):
        message = incoming
        for step in range(_LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1.0, message)
            message = transition_weights.T @ (messages[step] * potentials_by_step[step])
            message /= message.sum(axis=0)
        prev_incoming = incoming
        incoming = np.where(reset_mask[0], 1.0, np.roll(message, 1, axis=1))
        if np.allclose(prev_incoming, incoming, rtol=_TOLERANCE, atol=0):
            break
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
