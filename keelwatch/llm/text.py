"""Represent a batch of texts as flat arrays of bytes, words or characters."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelwatch.llm.arrays import (
    combine_hashes,
    mix64,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
)

LIMB_BYTES = 8


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a single-byte regex."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def view_as_limbs(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each position as a little-endian uint64 (a limb)."""
    return np.ndarray(
        len(data) - LIMB_BYTES + 1, dtype="<u8", buffer=data, strides=(1,)
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the byte strings between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each text's character count. Texts must be valid UTF-8."""
    concatenated = Bytes.of(texts).content.tobytes().decode()
    return (
        np.frombuffer(concatenated.encode("utf-32-le"), dtype="<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


@dataclass(frozen=True)
class Units:
    """Texts split into units, which are indexed across the batch: text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    ``data`` holds the concatenated bytes of the texts, followed by one limb of zero padding.
    """

    data: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first unit of every sliding window of ``width`` units within one text."""
        counts = np.maximum(self.sizes - width + 1, 0)
        return sizes_to_group_ids(counts), ranges(self.offsets[:-1], counts)

    def _byte_ranges(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return binary_array(
            self.data[ranges(starts, ends - starts)], sizes_to_offsets(ends - starts)
        )


@dataclass(frozen=True)
class Bytes(Units):
    """Texts whose units are their UTF-8 bytes."""

    @classmethod
    def of(cls, texts: pa.Array) -> Bytes:
        """Flatten a string or binary column that contains no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, dtype=np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", dtype=np.uint8)[
            offsets[0] : offsets[-1]
        ]
        return cls(np.pad(data, (0, LIMB_BYTES)), offsets - offsets[0])

    @property
    def content(self) -> np.ndarray:
        """The bytes without the padding."""
        return self.data[:-LIMB_BYTES]

    def hashes(self) -> np.ndarray:
        """Return a hash of each byte."""
        return mix64(self.content.astype(np.uint64))

    def excerpts(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the substring for each byte range."""
        return self._byte_ranges(first, stop)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Return each text with only the bytes selected by ``keep_mask``."""
        return binary_array(
            self.content[keep_mask], sizes_to_offsets(keep_mask)[self.offsets]
        )


@dataclass(frozen=True)
class Words(Units):
    """Texts whose units are words. Word ``i`` is ``data[starts[i]:ends[i]]``."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
        """Split a column that contains no nulls into words, the maximal runs of a :func:`byte_class`."""
        text_bytes = Bytes.of(texts)
        is_word_byte = word_bytes.take(text_bytes.content)
        continues_word = np.zeros(len(is_word_byte) + 1, dtype=bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_bytes.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            text_bytes.data, np.searchsorted(starts, text_bytes.offsets), starts, ends
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(self._limb_hashes(self.starts, lengths), lengths)
        long_word_idx = np.flatnonzero(lengths > LIMB_BYTES)
        n_extra_limbs = (lengths[long_word_idx] - 1) // LIMB_BYTES
        word_idx = np.repeat(long_word_idx, n_extra_limbs)
        offset = ranges(1, n_extra_limbs) * LIMB_BYTES
        np.add.at(
            hashes,
            word_idx,
            combine_hashes(
                self._limb_hashes(
                    self.starts[word_idx] + offset, lengths[word_idx] - offset
                ),
                -offset,
            ),
        )
        return hashes

    def _limb_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(LIMB_BYTES - lengths, 0)
        return mix64(view_as_limbs(self.data)[starts] << excess_bits.view(np.uint64))

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words (all by default) as a binary column."""
        return self._byte_ranges(self.starts[selection], self.ends[selection])

    def excerpts(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the substring for each non-empty word range, including the original separators."""
        return self._byte_ranges(self.starts[first], self.ends[stop - 1])

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Return each text with only the words selected by ``keep_mask``, joined by single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(keep_mask)[self.offsets], self.strings(keep_mask)
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
