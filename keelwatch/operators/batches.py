"""Apply NumPy functions to sorted groups, for the few steps where each result depends on the previous one."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from keelwatch.functions.geo import EARTH_RADIUS_NM

Arrays = Mapping[str, np.ndarray]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Arrays, np.ndarray], Arrays],
    schema: str,
) -> DataFrame:
    """Call ``func(columns, is_group_start)`` on batches of complete groups, each sorted by ``order_by``.

    Unlike ``applyInPandas``, this costs one call per batch instead of one per group. The caller
    must choose keys that bound the group size. Columns must be numeric and non-null; ``func``
    may return masked arrays to produce nulls.
    """

    def apply_numpy(
        batch: pa.RecordBatch, is_group_start: np.ndarray
    ) -> pa.RecordBatch:
        result = func(
            {name: np.asarray(batch[name]) for name in batch.column_names},
            is_group_start,
        )
        return pa.RecordBatch.from_pydict(
            {name: pa.array(values) for name, values in result.items()}
        )

    return map_sorted_groups(df, keys, order_by, apply_numpy, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` operates on Arrow batches and only the key columns must be numeric."""

    def apply(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(batches)
        return func(batch, _opens_group([batch[key].to_numpy() for key in keys]))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            last_group_start = np.flatnonzero(
                _opens_group([batch[key].to_numpy() for key in keys])
            )[-1]
            if last_group_start > 0:
                yield apply([*buffered, batch.slice(0, last_group_start)])
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield apply(buffered)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def _opens_group(keys: Sequence[np.ndarray]) -> np.ndarray:
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[True], key_changed])


def group_end_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each row's group."""
    ends = np.append(np.flatnonzero(is_group_start)[1:], len(is_group_start))
    return ends[np.cumsum(is_group_start) - 1]


def find_chain_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each chain ``i -> parents[i]`` by pointer jumping. A root points to itself."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def distance_nm(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """NumPy equivalent of :func:`keelwatch.functions.geo.haversine_nm`."""
    lon_scale = np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b))
    haversine = (
        np.sin(np.radians(lat_b - lat_a) / 2) ** 2
        + lon_scale * np.sin(np.radians(lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.minimum(np.sqrt(haversine), 1.0))
