"""Byte-pair encoding as a deterministic finite automaton (DFA) that scans a word in one left-to-right pass.

A token sequence is the encoding of its text if and only if no merge would cross the boundary between two
adjacent tokens (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The
automaton therefore only tracks the possible start positions of the current token and the candidates for each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_INFINITE_RANK = np.iinfo(np.int32).max

# A partial token match: the prefix read so far, a bitmask of the remaining candidate tokens with that
# prefix, and the number of preceding tokens not yet emitted.
Thread = tuple[str, int, int]
# The final token if the input ends here, the number of pending tokens including it, and the active threads.
State = tuple[str, int, tuple[Thread, ...]]

WORD_START: State = ("", 0, ())


class BpeAutomaton:
    """DFA built from an alphabet and its ranked merges. Each merge must produce a new token from earlier ones."""

    def __init__(
        self, alphabet: Iterable[str], merges: Sequence[tuple[str, str]]
    ) -> None:
        if len({left + right for left, right in merges}) < len(merges):
            raise ValueError("two merges make the same token")
        self._origin: dict[str, tuple[str, str, int]] = {}
        self._partners: dict[str, dict[str, int]] = defaultdict(dict)
        tokens = set(alphabet)
        for rank, (left, right) in enumerate(merges):
            if left in tokens and right in tokens and self._can_meet(left, right):
                tokens.add(left + right)
                self._origin[left + right] = left, right, rank
                self._partners[left][right] = rank

        self._tokens = sorted(tokens)
        self._index = {token: index for index, token in enumerate(self._tokens)}
        edges = (
            (token, subtoken, end_rank)
            for token in self._tokens
            for subtoken, end_rank in self._edge(token, 0)
        )
        indexed_edges = [
            (self._index[token], self._index[subtoken], end_rank)
            for token, subtoken, end_rank in edges
        ]
        self._left_edges = np.ascontiguousarray(np.transpose(indexed_edges))
        self._followers: dict[str, int] = {}
        self._ranges: dict[str, tuple[int, int]] = {"": (0, len(self._tokens))}

    def read(self, state: State, symbol: str) -> tuple[State, int]:
        """Consume one symbol and return the next state and the number of newly finalized tokens."""
        last_token, n_pending, threads = state
        active_threads: list[Thread] = []
        for prefix, candidates, n_preceding in (
            *threads,
            ("", self._followers_of(last_token), n_pending),
        ):
            next_prefix = prefix + symbol
            start, stop = self._range(next_prefix)
            candidates = (
                candidates >> start - self._ranges[prefix][0] & (1 << stop - start) - 1
                if start < stop
                else 0
            )
            if candidates & 1 and self._tokens[start] == next_prefix:
                last_token, n_pending, candidates = (
                    next_prefix,
                    n_preceding + 1,
                    candidates - 1,
                )
            if candidates:
                active_threads.append((next_prefix, candidates, n_preceding))
        n_finalized = min(
            [n_pending, *(n_preceding for _, _, n_preceding in active_threads)]
        )
        threads = tuple(
            (prefix, candidates, n_preceding - n_finalized)
            for prefix, candidates, n_preceding in active_threads
        )
        return (last_token, n_pending - n_finalized, threads), n_finalized

    def _range(self, prefix: str) -> tuple[int, int]:
        """Return the half-open index range of the tokens starting with ``prefix`` in the sorted vocabulary."""
        if prefix not in self._ranges:
            start = bisect_left(self._tokens, prefix)
            stop = bisect_left(self._tokens, prefix + "\U0010ffff")
            if start == stop:
                return start, stop
            self._ranges[prefix] = start, stop
        return self._ranges[prefix]

    def _edge(self, token: str, side: int) -> Iterator[tuple[str, int]]:
        """Yield each subtoken along one side of a token's merge tree, with the rank of the merge that consumes it."""
        end_rank = _INFINITE_RANK
        yield token, end_rank
        while token in self._origin:
            token, end_rank = self._origin[token][side], self._origin[token][2]
            yield token, end_rank

    def _can_meet(self, left: str, right: str) -> bool:
        """Check whether two adjacent tokens are both complete before any merge crosses their boundary.

        Rank ties are resolved in favour of the leftmost pair.
        """
        return not any(
            (rank := self._partners[left_subtoken].get(right_subtoken, _INFINITE_RANK))
            < left_end
            and rank <= right_end
            for left_subtoken, left_end in self._edge(left, 1)
            for right_subtoken, right_end in self._edge(right, 0)
        )

    def _followers_of(self, token: str) -> int:
        """Return a bitmask of the tokens that can follow ``token``. This is a vectorized :meth:`_can_meet`."""
        if token not in self._followers:
            min_merge_ranks = np.full(len(self._tokens), _INFINITE_RANK + 1)
            for left_subtoken, left_end in self._edge(token, 1):
                for right_subtoken, rank in self._partners[left_subtoken].items():
                    if rank >= left_end:
                        break
                    min_merge_ranks[self._index[right_subtoken]] = min(
                        rank, min_merge_ranks[self._index[right_subtoken]]
                    )
            token_indices, subtoken_indices, end_ranks = self._left_edges
            allowed = np.ones(len(self._tokens), dtype=bool)
            allowed[token_indices[min_merge_ranks[subtoken_indices] <= end_ranks]] = (
                False
            )
            self._followers[token] = int.from_bytes(
                np.packbits(allowed, bitorder="little"), "little"
            )
        return self._followers[token]
