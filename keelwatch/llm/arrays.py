"""Small numpy building blocks for the work that tasks do on a batch of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all of them."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """The hash of each ordered pair."""
    return mix64(
        hashes * GOLDEN_GAMMA + np.asarray(values).astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, the hash of the ``width`` values from there. Zeros follow the last value."""
    padded = np.pad(hashes, (0, width))
    total = hashes.copy()
    for offset in range(1, width):
        total *= GOLDEN_GAMMA
        total += padded[offset : offset + len(hashes)]
    return mix64(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """The group of each element, for consecutive groups of these sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each maximal run of positions that agree in all keys."""
    opens = np.ones(len(keys[0]), dtype=bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def group_minima(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each element, the least integer value in its group. Groups are numbered from zero."""
    least = np.full(
        groups.max(initial=0) + 1, np.iinfo(values.dtype).max, dtype=values.dtype
    )
    np.minimum.at(least, groups, values)
    return least[groups]


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive groups of values as a column of lists."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Equally long columns as one column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in even slices of about ``slice_bytes`` of ``text`` at most. A longer text stays whole."""
    for batch in filter(len, batches):
        before = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        n_slices = -(-before[-1] // slice_bytes)
        for start, size in zip(
            *find_runs(before[:-1] * n_slices // before[-1]), strict=True
        ):
            yield batch.slice(start, size)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by a numeric key, in batches that never cut through one value of it."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = find_runs(batch[key].to_numpy())[0][-1]
        if last_group > 0 or (held and held[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, last_group)])
            held = []
        held.append(batch.slice(last_group))
    if held:
        yield pa.concat_batches(held)
