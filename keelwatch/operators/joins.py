"""Skew-resistant equi-joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64

from keelwatch.sources.scratch import materialize

BROADCAST_ROWS = 200_000
TILE_ROWS = 1024
TILE_KEYS = ("_left_part", "_right_part")

_SAMPLE_FRACTION = 1 / 16
_MAX_TILED_BUCKETS = 100_000

# Signature of the join strategies below: left side, right side and join keys.
Join = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count the rows and hint a broadcast join up to ``max_rows``, else a sort-merge join. Assumes narrow rows."""
    return broadcast(rows) if rows.count() <= max_rows else rows.hint("merge")


def prepare_aggregate_for_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back to rows whose join key may be skewed.

    Spark only splits a skewed join whose two sides come straight from a shuffle, and an aggregate
    on the join key does not. Once materialized it does, unless it is small enough to broadcast.
    """
    return broadcast_if_small(materialize(aggregate), BROADCAST_ROWS)


def prefilter_by_keys(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Prefilter rows with a broadcast semi-join on the columns of ``filter_keys`` to reduce downstream work.

    The filter is best-effort and never shuffles ``rows``: if there are too many keys to broadcast, all rows are kept.
    """
    distinct_keys = materialize(filter_keys.distinct())
    return (
        rows.join(broadcast(distinct_keys), distinct_keys.columns, "semi")
        if distinct_keys.count() <= BROADCAST_ROWS
        else rows
    )


def suffix_columns(
    rows: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append a suffix to all columns not in ``exclude``, to disambiguate the two sides of a join."""
    return rows.withColumnsRenamed(
        {name: name + suffix for name in rows.columns if name not in exclude}
    )


def join_sides(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a sort-merge inner join, suffixing non-key columns with ``_a`` (left) or ``_b`` (right).

    In a self-join, Spark shuffles the rows once and reuses the exchange for both sides.
    """
    return suffix_columns(left, "_a", keys).join(
        suffix_columns(right, "_b", keys).hint("merge"), list(keys)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run :func:`join_sides` with salting to spread each skewed bucket (one join key value) over many tasks.

    A bucket's cost is the product of its row counts on both sides, so it overloads a task long before it
    reaches the byte threshold of Spark's own skew join handling.
    """
    return join_sides(*tile_skewed_join(left, right, keys, tile_rows)).drop(*TILE_KEYS)


def tile_skewed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the sides and keys of an equivalent inner join with skewed buckets salted. Scans both inputs once.

    Both sides of a skewed bucket are hashed into parts of about ``tile_rows`` rows, and every combination of two
    parts (a tile) gets its own key in :data:`TILE_KEYS`. Each pair of rows is still joined exactly once.
    """
    skewed_buckets = _estimate_skewed_buckets(left, right, keys, tile_rows)
    if not skewed_buckets.num_rows:
        return left, right, list(keys)
    part_counts = broadcast(left.sparkSession.createDataFrame(skewed_buckets))

    def salt_and_replicate(
        side: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            side.withColumn("_bucket", xxhash64(*keys))
            .join(part_counts, "_bucket", "left")
            .fillna(1, [salt_column, replica_column])
            .withColumn(salt_column, pmod(xxhash64(*side.columns), salt_column))
            .withColumn(
                replica_column, expr(f"explode(sequence(0, {replica_column} - 1))")
            )
            .drop("_bucket")
        )

    return (
        salt_and_replicate(left, *TILE_KEYS),
        salt_and_replicate(right, *reversed(TILE_KEYS)),
        [*keys, *TILE_KEYS],
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast-join ``left`` if its row count allows, else use :func:`tiled_join`. ``right`` is computed once."""
    if left.count() > max_rows:
        return tiled_join(left, materialize(right), keys)
    return broadcast(suffix_columns(left, "_a", keys)).join(
        suffix_columns(right, "_b", keys), list(keys)
    )


def with_join_filter(join: Join, condition: Column | str) -> Join:
    """Wrap a join with a cheap filter, which Spark evaluates before the expensive predicates that follow it."""
    return lambda left, right, keys: join(left, right, keys).filter(condition)


def _estimate_skewed_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> pa.Table:
    """Estimate from a sample how many parts each side of the most expensive buckets needs.

    The estimate only affects partitioning, never the join result. The limit bounds the broadcast size;
    a bucket beyond it is joined unsalted, and accounts for less than a hundred-thousandth of the work.
    """

    def sample_buckets(side: DataFrame, is_left: bool, is_right: bool) -> DataFrame:
        bucket_sql = f"xxhash64({', '.join(keys)}) AS _bucket"
        return side.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
            bucket_sql, f"{is_left} AS _left", f"{is_right} AS _right"
        )

    def part_count_sql(side: str) -> str:
        return f"greatest(ceil(count_if({side}) / {tile_rows * _SAMPLE_FRACTION}D), 1) AS {side}_part"

    sampled = (
        sample_buckets(left, True, True)
        if left is right
        else sample_buckets(left, True, False).union(sample_buckets(right, False, True))
    )
    return (
        sampled.groupBy("_bucket")
        .agg(expr(part_count_sql("_left")), expr(part_count_sql("_right")))
        .filter("_left_part * _right_part > 1")
        .orderBy(expr("-_left_part * _right_part"))
        .limit(_MAX_TILED_BUCKETS)
        .toArrow()
    )
