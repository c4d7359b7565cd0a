"""Deterministic finite-state transducers that emit counts, vectorized across the chunks of a stream.

See Mytkowicz, Musuvathi and Schulte, "Data-Parallel Finite-State Machines" (2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

from keelwatch.llm.arrays import GOLDEN_GAMMA

START_STATE = 0

_LOOKBACK = 24
_SYMBOL_BITS = 21
_EMPTY_SLOT = -1


class Transducer:
    """Transition table for ``step_fn(state, symbol) -> (state, count)``, with state ids from :data:`START_STATE`.

    Transitions are compiled on first use, as in a lazy DFA: a full table over all of Unicode would be too
    large, and real text uses only a small part of it.
    """

    def __init__(
        self, start: Hashable, step_fn: Callable[[Hashable, int], tuple[Hashable, int]]
    ) -> None:
        self._step = step_fn
        self._states = [start]
        self._numbers = {start: START_STATE}
        self.n_transitions = 0
        self._allocate(slot_bits=16)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process all chunks in lockstep, each from its own state. Return the final states and total counts."""
        totals = np.zeros(len(chunks), dtype=np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            outcomes = self._outcomes[slots]
            states = outcomes >> 32
            totals += outcomes & 0xFFFFFFFF
        return states, totals

    def run_one(self, state_id: int, chunk: np.ndarray) -> tuple[int, int]:
        """Process a single chunk like :meth:`run`, bypassing the transition table to avoid its overhead."""
        state, total = self._states[state_id], 0
        for symbol in chunk.tolist():
            state, count = self._step(state, symbol)
            total += count
        return self._number(state), total

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _compile(self, keys: np.ndarray) -> None:
        results = (
            self._step(self._states[key >> _SYMBOL_BITS], key % (1 << _SYMBOL_BITS))
            for key in keys.tolist()
        )
        outcomes = np.array(
            [self._number(state) << 32 | count for state, count in results]
        )
        self.n_transitions += len(keys)
        if 3 * self.n_transitions > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys, outcomes = np.append(keys, self._keys[occupied]), np.append(
                outcomes, self._outcomes[occupied]
            )
            self._allocate((3 * self.n_transitions).bit_length())
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._outcomes[slots[inserted]] = outcomes[inserted]
            keys, outcomes = keys[~inserted], outcomes[~inserted]

    def _allocate(self, slot_bits: int) -> None:
        self._slot_bits = slot_bits
        self._keys = np.full(1 << slot_bits, _EMPTY_SLOT)
        self._outcomes = np.zeros_like(self._keys)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's slot, or an empty one, by linear probing. Also return the indices of missing keys."""
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._slot_bits).view(
            np.int64
        )
        misses = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != _EMPTY_SLOT) & (stored_keys != keys[probing])
            ]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return slots, misses[self._keys[slots[misses]] == _EMPTY_SLOT]


def running_counts(transducer: Transducer, chunks: np.ndarray) -> np.ndarray:
    """Return the cumulative count at the end of each chunk, treating the rows of ``chunks`` as one stream."""
    _, counts = prefix_scan(*build_state_maps(transducer, chunks))
    return counts[:, 0]


def build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each chunk's possible entry states to their exit states and emitted counts.

    Starting chunk ``i`` in its ``j``-th entry state emits ``counts[i, j]`` and leads to the next chunk's
    entry state at index ``exits[i, j]``. A chunk's first entry state is predicted by running a short lookback
    window from the start state. When earlier context matters, such as inside a very long word, the previous
    chunk exits in a different state, and entry states are added until every exit state is covered.
    """
    predicted_states = np.full(len(chunks), START_STATE)
    predicted_states[1:], _ = transducer.run(
        predicted_states[1:], chunks[:-1, -_LOOKBACK:]
    )
    exit_states, predicted_counts = transducer.run(predicted_states, chunks)

    entry_states = [[state] for state in predicted_states.tolist()]
    cache: dict[tuple[int, bytes], tuple[int, int]] = {}
    updates: list[tuple[int, int, int, int]] = []
    for chunk_idx in (
        np.flatnonzero(exit_states[:-1] != predicted_states[1:]) + 1
    ).tolist():
        state = int(exit_states[chunk_idx - 1])
        updates.append((chunk_idx - 1, 0, state, predicted_counts[chunk_idx - 1]))
        while chunk_idx < len(chunks) and state not in entry_states[chunk_idx]:
            entry_states[chunk_idx].append(state)
            if (cache_key := (state, chunks[chunk_idx].tobytes())) not in cache:
                cache[cache_key] = transducer.run_one(state, chunks[chunk_idx])
            state, count = cache[cache_key]
            updates.append((chunk_idx, len(entry_states[chunk_idx]) - 1, state, count))
            chunk_idx += 1

    exits = np.zeros((len(chunks), max(map(len, entry_states))), dtype=np.int64)
    counts = np.zeros_like(exits)
    counts[:, 0] = predicted_counts
    for chunk_idx, entry_idx, state, count in updates:
        counts[chunk_idx, entry_idx] = count
        if chunk_idx + 1 < len(chunks):
            exits[chunk_idx, entry_idx] = entry_states[chunk_idx + 1].index(state)
    return exits, counts


def prefix_scan(exits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps in O(log n) parallel steps (Hillis-Steele scan)."""
    stride = 1
    while stride < len(exits):
        left_exits = exits[:-stride]
        counts = np.vstack(
            [
                counts[:stride],
                counts[:-stride] + np.take_along_axis(counts[stride:], left_exits, 1),
            ]
        )
        exits = np.vstack(
            [exits[:stride], np.take_along_axis(exits[stride:], left_exits, 1)]
        )
        stride *= 2
    return exits, counts
