"""Forward-backward algorithm for a linear-chain conditional random field (CRF) over concatenated sequences."""

from __future__ import annotations

import numpy as np

_CHUNK_STEPS = 64
_TOLERANCE = 1e-12


class LinearChainCrf:
    """Label distribution defined by ``scores[label, position]`` and ``transitions[label, next label]``.

    Both are log-potentials. ``is_start`` marks the first position of each sequence.
    """

    def __init__(
        self, scores: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._emissions = np.exp(scores - scores.max(axis=0), dtype=np.float64)
        self._moves = np.exp(transitions - transitions.max(), dtype=np.float64)
        self._opens = is_start
        self._from_left = _forward_messages(self._emissions, is_start, self._moves.T)
        is_end = np.roll(is_start, -1)
        self._from_right = _forward_messages(
            self._emissions[:, ::-1], is_end[::-1], self._moves
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._from_left * self._emissions * self._from_right
        return joint / joint.sum(axis=0)

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        forward = (self._from_left * self._emissions)[:, :-1]
        backward = (self._emissions * self._from_right)[:, 1:]
        normalizers = (forward * (self._moves @ backward)).sum(axis=0)
        return self._moves * ((forward * (~self._opens[1:] / normalizers)) @ backward.T)


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position of each sequence, normalized to sum to one.

    Positions are split into chunks that are processed together in a vectorized pass, so a long text takes no
    more steps per pass than a short one. Each chunk is recomputed until its incoming message converges.
    """
    n_labels, n_positions = emissions.shape
    padding = -n_positions % _CHUNK_STEPS
    emissions = np.pad(emissions, [(0, 0), (0, padding)], constant_values=1)
    emissions = emissions.reshape(n_labels, -1, _CHUNK_STEPS).transpose(2, 0, 1)
    is_end = (
        np.append(is_start[1:], np.ones(padding + bool(n_positions), dtype=bool))
        .reshape(-1, _CHUNK_STEPS)
        .T
    )

    n_chunks = is_end.shape[1]
    messages = np.empty((n_labels, n_chunks, _CHUNK_STEPS))
    incoming = np.full((n_labels, n_chunks + 1), 1 / n_labels)
    stale_chunks = np.arange(n_chunks)
    while len(stale_chunks):
        buffer = emissions.take(stale_chunks, axis=2)
        end_mask = is_end[:, stale_chunks]
        message = incoming[:, stale_chunks]
        for step in range(_CHUNK_STEPS):
            next_message = transitions @ (message * buffer[step])
            next_message[:, end_mask[step]] = 1
            buffer[step], message = message, next_message / next_message.sum(axis=0)
        messages[:, stale_chunks] = buffer.transpose(1, 2, 0)
        changed = (
            np.abs(message - incoming[:, stale_chunks + 1]).max(axis=0) > _TOLERANCE
        )
        incoming[:, stale_chunks + 1] = message
        stale_chunks = stale_chunks[changed & (stale_chunks + 1 < n_chunks)] + 1
    return messages.reshape(n_labels, -1)[:, :n_positions]
