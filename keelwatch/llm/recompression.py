"""Substring deduplication by recompression (Jeż, "Recompression: a simple and powerful technique", 2016).

Each phase replaces every run of one symbol, and then every pair of a "left" and a "right" symbol, with a
new symbol. A symbol's ID and side are hashes of what it replaces, so all tasks assign the same IDs
without sharing a dictionary, and equal substrings get the same symbols except near their boundaries.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelwatch.llm.arrays import combine_hashes, find_runs, window_minima
from keelwatch.llm.repeats import BUCKET_SEGMENTS, Matcher, remove_repeats
from keelwatch.llm.text import Words

WINDOW_WORDS = 50


class Symbols(NamedTuple):
    """Words parsed into symbols. Each symbol covers ``size`` words and depends only on the context ``low:high``."""

    name: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, before any removal. Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, the
    removed ``spans`` as word offsets, and ``text``, the remaining words joined by single spaces.

    Candidates are found through shared high-level symbols and verified with exact IDs, so a hash collision
    can never remove a word. See :mod:`keelwatch.llm.repeats` for how the work is distributed.

    Null text is treated as empty. Duplicates within one ``doc_id`` are kept, so duplicate rows get the same
    result and do not affect each other. Rows with a null ``doc_id`` are excluded from matching and keep all words.
    """
    matcher = Matcher(window, Words.of, interior_anchors, exact_names)
    return remove_repeats(docs, matcher, bucket_segments).selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


def interior_anchors(words: Words, window: int) -> np.ndarray:
    """Return the anchor of the window at each word: a key for the longest symbol whose context lies inside it.

    Only symbols whose context spans at most half a window are candidates, so many windows share an anchor.
    Single words always qualify, so every window has one.
    """
    reach = window // 2 + 1
    stride = window - reach + 1
    hashes = words.hashes()
    min_ranks = np.full(len(hashes) + window + 1, np.iinfo(np.uint64).max)
    for candidates in generate_symbols(hashes, reach):
        candidates = candidates.take(
            np.flatnonzero(candidates.high - candidates.low <= reach)
        )
        rank = (255 - np.minimum(candidates.size, 255)).astype(
            np.uint64
        ) << 56 | candidates.name >> 8
        # Slot i applies to `stride` windows starting at i - window. Two slots cover windows high - window to low.
        np.minimum.at(min_ranks, candidates.high, rank)
        np.minimum.at(min_ranks, candidates.low + reach, rank)
    return window_minima(min_ranks, stride)[reach : reach + len(hashes)]


def generate_symbols(words: np.ndarray, reach: int) -> Iterator[Symbols]:
    """Yield the hashed words, then each step's new symbols, until every context exceeds ``reach`` words."""
    position = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(position), position, position + 1)
    yield symbols
    for phase in itertools.count():
        if len(symbols.name) < 2 or (symbols.high - symbols.low).min() > reach:
            return
        symbols, new_idx = _compress_runs(symbols, words)
        yield symbols.take(new_idx)
        symbols, new_idx = _compress_pairs(symbols, phase)
        yield symbols.take(new_idx)


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Replace each maximal run with one symbol. Returns the new parse and the indices of the new symbols."""
    stop = np.cumsum(symbols.size, dtype=np.int32)
    start = stop - symbols.size
    low = np.minimum(symbols.low, start - 1)
    high = np.maximum(symbols.high, stop + 1)
    # The adjacent word usually proves that a neighbouring symbol differs. If not, include the neighbour's context.
    first_word = words[start]
    last_word = words[stop - 1]
    ambiguous_idx = np.flatnonzero(last_word[1:] == last_word[:-1])
    low[ambiguous_idx + 1] = np.minimum(
        low[ambiguous_idx + 1], symbols.low[ambiguous_idx]
    )
    high[ambiguous_idx + 1] = np.maximum(
        high[ambiguous_idx + 1], symbols.high[ambiguous_idx]
    )
    ambiguous_idx = np.flatnonzero(first_word[1:] == first_word[:-1])
    low[ambiguous_idx] = np.minimum(low[ambiguous_idx], symbols.low[ambiguous_idx + 1])
    high[ambiguous_idx] = np.maximum(
        high[ambiguous_idx], symbols.high[ambiguous_idx + 1]
    )

    first, counts = find_runs(symbols.name)
    compressed = Symbols(symbols.name, symbols.size, low, high).take(first)
    new_idx = np.flatnonzero(counts > 1)
    compressed.name[new_idx] = combine_hashes(compressed.name[new_idx], counts[new_idx])
    compressed.size[new_idx] *= counts[new_idx]
    run = np.repeat(new_idx, counts[new_idx] - 1)
    member = np.flatnonzero(symbols.name[1:] == symbols.name[:-1]) + 1
    np.minimum.at(compressed.low, run, low[member])
    np.maximum.at(compressed.high, run, high[member])
    return compressed, new_idx


def _compress_pairs(symbols: Symbols, phase: int) -> tuple[Symbols, np.ndarray]:
    """Replace each adjacent left-right pair with one symbol."""
    is_left = combine_hashes(symbols.name, ~phase).view(np.int64) < 0
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    first = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    compressed = symbols.take(first)

    # Whether or not it was merged, a symbol now depends on the neighbour it could pair with.
    neighbour_idx = first + 2 * is_left[first] - 1
    np.minimum(
        compressed.low, symbols.low.take(neighbour_idx, mode="clip"), out=compressed.low
    )
    np.maximum(
        compressed.high,
        symbols.high.take(neighbour_idx, mode="clip"),
        out=compressed.high,
    )
    new_idx = np.flatnonzero(is_pair_start[first])
    compressed.name[new_idx] = combine_hashes(
        compressed.name[new_idx], symbols.name[neighbour_idx[new_idx]]
    )
    compressed.size[new_idx] += symbols.size[neighbour_idx[new_idx]]
    return compressed, new_idx


def exact_names(
    words: Words, first: np.ndarray, _: np.ndarray, window: int
) -> np.ndarray:
    """Return collision-free IDs for the windows at ``first``, using dictionary encoding and prefix doubling."""
    ids = words.strings().dictionary_encode().indices.to_numpy()
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        ids = (
            pa.array(ids[:-step].astype(np.int64) << 32 | ids[step:])
            .dictionary_encode()
            .indices.to_numpy()
        )
        prefix_length += step
    return ids[first]
