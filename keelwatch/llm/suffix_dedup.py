"""Suffix-array deduplication by deep-shallow sorting (Manzini and Ferragina, 2004).

Suffixes are bucketed by a minimizer of their prefix instead of by the prefix itself, so neighbouring
suffixes can be shuffled as one text segment. Each bucket's suffix array is then built to a depth of
one window: multikey quicksort sorts on the leading bytes, and blind tries sort the groups that are
still tied. Both are vectorized over all unresolved groups in a batch.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from keelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
    find_runs,
    window_minima,
)
from keelwatch.llm.repeats import BUCKET_SEGMENTS, Matcher, remove_repeats
from keelwatch.llm.text import LIMB_BYTES, Bytes, view_as_limbs

WINDOW_BYTES = 50
SHALLOW_BYTES = 24


def remove_repeated_bytes(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Remove every sequence of ``window`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, and a match never crosses a document boundary. Windows are matched
    against the original input, before any removal. Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``,
    the removed ``spans`` as byte offsets, and the remaining bytes as ``kept``, which is binary because a span
    may split a multi-byte character. See :mod:`keelwatch.llm.repeats` for how the work is distributed.

    Null text is treated as empty. Duplicates within one ``doc_id`` are kept, so duplicate rows get the same
    result and do not affect each other. Rows with a null ``doc_id`` are excluded from matching and keep all bytes.
    """
    matcher = Matcher(window, Bytes.of, minimizers, prefix_classes)
    return remove_repeats(docs, matcher, bucket_segments).withColumnRenamed(
        "n_units", "n_bytes"
    )


def minimizers(texts: Bytes, window: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window at each byte, using n-grams just under half a window long."""
    gram_bytes = max((window - 1) // 2, 1)
    n_grams = texts.offsets[-1] + window - gram_bytes
    limbs = view_as_limbs(np.pad(texts.data, (0, window)))
    hashes = np.full(n_grams, GOLDEN_GAMMA)
    for depth in range(0, gram_bytes, LIMB_BYTES):
        hashes ^= limbs[depth : depth + n_grams] << 8 * max(
            depth + LIMB_BYTES - gram_bytes, 0
        )
        hashes ^= hashes >> 32
        hashes *= GOLDEN_GAMMA
    return window_minima(hashes, window - gram_bytes + 1)


def prefix_classes(
    texts: Bytes, suffixes: np.ndarray, buckets: np.ndarray, window: int
) -> np.ndarray:
    """Return each suffix's class ID: its suffix-array interval, in which all share a ``window``-byte prefix."""
    order, is_boundary = sort_suffixes(texts.data, suffixes, buckets, window)
    classes = np.empty_like(order)
    classes[order] = np.cumsum(is_boundary) - 1
    return classes


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes in each run of equal ``buckets`` by their first ``depth`` bytes. None may be shorter.

    Returns the sort order, as indices into ``suffixes``, and a mask of the entries that differ from the previous one.
    """
    order = np.arange(len(suffixes))
    is_boundary = np.zeros(len(suffixes), dtype=bool)
    starts, sizes = find_runs(buckets)
    is_boundary[starts] = True
    shallow_depth = min(SHALLOW_BYTES, depth - depth % LIMB_BYTES)
    _multikey_quicksort(
        view_as_limbs(data), suffixes, order, is_boundary, starts, sizes, shallow_depth
    )
    if len(suffixes) and shallow_depth < depth:
        _blind_trie_sort(
            sliding_window_view(data, depth - shallow_depth),
            suffixes + shallow_depth,
            order,
            is_boundary,
        )
    return order, is_boundary


def _multikey_quicksort(
    limbs: np.ndarray,
    suffixes: np.ndarray,
    order: np.ndarray,
    is_boundary: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> None:
    """Partition each group three ways on a random pivot's next eight bytes. Only the equal part advances in depth."""
    rng = np.random.default_rng(0)
    depths = np.zeros_like(starts)
    while (is_unresolved := (sizes > 1) & (depths < max_depth)).any():
        starts = starts[is_unresolved]
        sizes = sizes[is_unresolved]
        depths = depths[is_unresolved]
        positions = ranges(starts, sizes)
        group_ids = sizes_to_group_ids(sizes)
        offsets = sizes_to_offsets(sizes)
        suffix_idx = order[positions]
        keys = limbs[suffixes[suffix_idx] + depths[group_ids]].byteswap()
        pivots = keys[rng.integers(offsets[:-1], offsets[1:])][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = suffix_idx[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids)
        nonempty_ids = np.flatnonzero(partition_sizes)
        starts = positions[sizes_to_offsets(partition_sizes)[nonempty_ids]]
        sizes = partition_sizes[nonempty_ids]
        depths = depths[nonempty_ids // 3] + LIMB_BYTES * (nonempty_ids % 3 == 1)
        is_boundary[starts] = True


def _blind_trie_sort(
    tails: np.ndarray, suffixes: np.ndarray, order: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Sort each group that is still tied by building a blind trie level by level, keeping its leaves in order.

    Nodes store no text. Each skips its suffixes' common prefix, whatever its length, and has one child per
    distinct byte at the first mismatch. A node with no mismatch is a leaf.
    """
    starts = np.flatnonzero(is_boundary)
    sizes = np.diff(starts, append=len(is_boundary))
    while (is_unresolved := sizes > 1).any():
        starts = starts[is_unresolved]
        sizes = sizes[is_unresolved]
        positions = ranges(starts, sizes)
        node_ids = sizes_to_group_ids(sizes)
        offsets = sizes_to_offsets(sizes)[:-1]
        suffix_idx = order[positions]
        tail_bytes = tails[suffixes[suffix_idx]]
        has_mismatch = np.logical_or.reduceat(
            tail_bytes != tail_bytes[offsets[node_ids]], offsets
        )
        child_ids = (
            256 * node_ids
            + tail_bytes[
                np.arange(len(tail_bytes)), has_mismatch.argmax(axis=1)[node_ids]
            ]
        )
        child_order = np.argsort(child_ids, kind="stable")
        order[positions] = suffix_idx[child_order]

        first, sizes = find_runs(child_ids[child_order])
        was_split = has_mismatch.any(axis=1)[node_ids[first]]
        starts = positions[first[was_split]]
        sizes = sizes[was_split]
        is_boundary[starts] = True
