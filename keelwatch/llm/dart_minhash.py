"""Weighted word shingles and their DartMinHash signatures (Christiani, "DartMinHash", 2020)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    sizes_to_group_ids,
    ranges,
    find_runs,
)
from keelwatch.llm.text import Words

NO_DART = np.iinfo(np.uint64).max

# Lookup table from the top 16 bits of a unit region's hash to its dart count, which follows Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DARTS_IN_REGION = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_REGIONS_PER_BATCH = 1 << 16


class WeightedSets(NamedTuple):
    """``count`` sparse vectors in COO format, sorted by ``owner``.

    Each entry has an ``owner`` (the vector index), an ``element`` and a positive ``weight``.
    """

    count: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray


def shingle_counts(texts: pa.Array, width: int) -> WeightedSets:
    """Count the lowercased ``width``-word shingles in each text. A shorter text yields a single shingle."""
    words = Words.of(pc.utf8_lower(texts))
    n_shingles = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    text_ids = sizes_to_group_ids(n_shingles)
    shingle_starts = ranges(words.offsets[:-1], n_shingles)
    hashes = np.pad(words.hashes(), (0, width))
    n_words = words.sizes[text_ids]
    shingles = hashes[shingle_starts]
    for offset in range(1, width):
        shingles = shingles * GOLDEN_GAMMA + hashes[shingle_starts + offset] * (
            offset < n_words
        )
    shingles = mix64(shingles)

    for start, size in zip(*find_runs(text_ids), strict=True):
        shingles[start : start + size].sort()
    run_starts, counts = find_runs(text_ids, shingles)
    return WeightedSets(len(texts), text_ids[run_starts], shingles[run_starts], counts)


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Compute a signature of ``length`` values for each set.

    The fraction of positions where two signatures match estimates their weighted Jaccard similarity.

    Each element has a weight-by-rank plane divided into unit regions. Darts are placed by hashing, so
    they are identical across sets. A dart hits a set if it falls below the element's weight in that set.
    Each dart maps to one signature position, which stores its minimum-rank hit. Ranks are scanned only
    until all positions are filled, so a set costs its total weight plus about ``length * log(length)``
    darts. The signature of an empty set is all :data:`NO_DART`.
    """
    signatures = np.full((sets.count, length), NO_DART)
    total_weights = np.bincount(sets.owner, sets.weight, sets.count)
    n_strips = np.ceil(sets.weight).astype(np.int64)
    entry_ids = sizes_to_group_ids(n_strips)
    offsets = ranges(0, n_strips)
    set_ids = sets.owner[entry_ids]
    strips = combine_hashes(sets.element[entry_ids], offsets)
    heights = sets.weight[entry_ids] - offsets
    strides = np.ceil(length * (math.log(length) + 1) / total_weights[set_ids]).astype(
        np.int64
    )

    iteration = 0
    while len(set_ids):
        for start, size in zip(
            *find_runs(np.cumsum(strides) // _REGIONS_PER_BATCH), strict=True
        ):
            batch = slice(start, start + size)
            _throw_darts(
                signatures,
                set_ids[batch],
                strips[batch],
                heights[batch],
                iteration * strides[batch],
                strides[batch],
            )
        unfilled = (signatures == NO_DART).any(axis=1)[set_ids]
        set_ids = set_ids[unfilled]
        strips = strips[unfilled]
        heights = heights[unfilled]
        strides = strides[unfilled]
        iteration += 1
    return signatures


def _throw_darts(
    signatures: np.ndarray,
    set_ids: np.ndarray,
    strips: np.ndarray,
    heights: np.ndarray,
    start_ranks: np.ndarray,
    n_ranks: np.ndarray,
) -> None:
    """Update ``signatures`` in place with the dart hits in the given rank range of each strip.

    A strip is one unit of an element's weight, identified by a hash. Only darts below its height count as hits.
    Each 64-bit dart encodes its rank within the region (32 bits), height (16) and signature position (16).
    """
    region_strip_ids = sizes_to_group_ids(n_ranks)
    ranks = ranges(start_ranks, n_ranks).view(np.uint64)
    region_hashes = combine_hashes(strips[region_strip_ids], ranks)
    n_darts = _DARTS_IN_REGION[(region_hashes >> 48).view(np.int64)]
    region_ids = sizes_to_group_ids(n_darts)
    darts = combine_hashes(region_hashes[region_ids], ranges(0, n_darts))
    strip_ids = region_strip_ids[region_ids]

    dart_ranks = ranks[region_ids] << 32 | darts >> 32
    if heights.min() < 1:
        dart_ranks[(darts >> 16 & 0xFFFF) >= heights[strip_ids] * (1 << 16)] = NO_DART
    positions = ((darts & 0xFFFF) * signatures.shape[1] >> 16).view(np.int64)
    np.minimum.at(
        signatures.reshape(-1),
        set_ids[strip_ids] * signatures.shape[1] + positions,
        dart_ranks,
    )


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-length LSH bands and hash each band together with its index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = combine_hashes(keys, values)
    return keys.view(np.int64)
