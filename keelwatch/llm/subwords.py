"""Vocabulary building and hashed character n-grams for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelwatch.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, ranges
from keelwatch.llm.text import Words, code_points

_WORD_BOUNDARY = ord(" ")


def build_vocabulary(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary of distinct lowercased words and the vocabulary index of each input word."""
    encoded = words.strings().dictionary_encode()
    lowercased = pc.utf8_lower(
        encoded.dictionary.cast(pa.large_string())
    ).dictionary_encode()
    return lowercased.dictionary, lowercased.indices.take(encoded.indices).to_numpy()


class WordCharacters:
    """Flattened characters of words, each wrapped in boundary markers. An n-gram containing a marker is an affix."""

    def __init__(self, words: pa.Array) -> None:
        char_codes, lengths = code_points(words)
        self.sizes = lengths + 2
        self.offsets = sizes_to_offsets(self.sizes)
        self._points = np.full(self.offsets[-1], _WORD_BOUNDARY, dtype=np.uint64)
        self._points[ranges(self.offsets[:-1] + 1, lengths)] = char_codes
        self._remaining = -ranges(-self.sizes, self.sizes)

    def ngrams(self, lengths: range, hash_bits: int) -> Iterator[np.ndarray]:
        """For each length, yield the hash bucket of the n-gram at every position, or 0 if it overruns its word."""
        hashes = np.zeros_like(self._points)
        for length in range(1, lengths.stop):
            next_chars = self._points[length - 1 :]
            hashes[: len(next_chars)] += next_chars
            hashes ^= hashes >> 29
            hashes *= GOLDEN_GAMMA
            if length in lengths:
                yield (hashes >> 64 - hash_bits).view(np.int64) * (
                    self._remaining >= length
                )

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values for each word."""
        return np.add.reduceat(values, self.offsets[:-1])
