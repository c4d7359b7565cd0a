"""Skew-resistant time-series operations that never put a key's whole history into one task.

``Window.partitionBy("mmsi")`` would send every report with a factory-default MMSI to one task.
Instead, rows are split into time buckets that are processed independently, and only the few
boundary rows of a key's buckets are combined. All functions expect a timestamp column ``ts``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from keelwatch.functions import ColumnLike, to_column
from keelwatch.functions.clock import HOUR_S, add_seconds_sql, slots_spanned, time_slot
from keelwatch.sources.scratch import materialize

TIME_BUCKET_S = HOUR_S

# Sentinel bucket that holds the boundary rows of all other buckets.
_BOUNDARY_BUCKET = -1

# Minimum ratio of bucket length to overlap when rows are replicated across bucket boundaries.
_BUCKET_TO_OVERLAP_RATIO = 8

# A group with no more rows than this is never worth splitting.
_MIN_SKEW_ROWS = 10_000
_SAMPLE_FRACTION = 1 / 64

# Inputs up to this size fit in a single task, regardless of key distribution.
ONE_TASK_BYTES = 32 << 20

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggregateSpec = tuple[Callable[[Column], Column], ColumnLike]


def with_time_bucket(rows: DataFrame) -> DataFrame:
    """Add each row's time bucket as the column ``stretch``."""
    return rows.withColumn("stretch", time_slot("ts", TIME_BUCKET_S))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the source tables and files are small enough to ignore skew. Does not trigger a Spark job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
        <= ONE_TASK_BYTES
    )


def is_skewed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a key's largest time bucket, or its combined boundary rows, exceed one task's share of the rows.

    This is estimated from a sample, so use it only to choose a partitioning strategy.
    """
    if fits_one_task(rows):
        return False
    max_group_rows, total = (
        with_time_bucket(rows.sample(_SAMPLE_FRACTION, seed=0))
        .groupBy(*keys, "stretch", "ts")
        .count()
        .groupBy(*keys, "stretch")
        # Every sampled bucket has a first and a last row; only extra rows at those timestamps indicate skew.
        .agg(
            expr("sum(count) AS size"),
            expr("min_by(count, ts) + max_by(count, ts) - 2 AS on_seams"),
        )
        .groupBy(*keys)
        .agg(
            expr("greatest(max(size), sum(on_seams)) AS largest"),
            expr("sum(size) AS total"),
        )
        .selectExpr("coalesce(max(largest), 0)", "coalesce(sum(total), 0)")
        .first()
    )
    return _exceeds_skew_threshold(rows, max_group_rows, total)


def has_skewed_timestamp(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Like :func:`is_skewed`, but check for skew on a single key and timestamp, which time bucketing cannot split."""
    if fits_one_task(rows):
        return False
    ts_counts = rows.sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys, "ts").count()
    return _exceeds_skew_threshold(
        rows,
        *ts_counts.selectExpr(
            "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
        ).first(),
    )


def _exceeds_skew_threshold(rows: DataFrame, max_group_rows: int, total: int) -> bool:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max_group_rows > max(
        _MIN_SKEW_ROWS * _SAMPLE_FRACTION, total / num_partitions
    )


def with_recent_previous(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], within_s: float
) -> DataFrame:
    """Add ``prev_<column>`` from the key's preceding row if that is at most ``within_s`` older.

    Rows must be unique per key and ``ts``. Rows near the end of a time bucket are replicated into
    the next, so one shuffle suffices. The result is partitioned by the keys and a new bucket
    column, ``stretch``.
    """
    bucket_s = max(TIME_BUCKET_S, within_s * _BUCKET_TO_OVERLAP_RATIO)
    bucket_window = Window.partitionBy(*keys, "stretch").orderBy("ts")
    is_within_gap = expr(f"_prev_ts >= {add_seconds_sql('ts', -within_s)}")
    return (
        rows.withColumn(
            "stretch",
            explode(slots_spanned("ts", add_seconds_sql("ts", within_s), bucket_s)),
        )
        .withColumns(
            {
                f"_prev_{name}": lag(name).over(bucket_window)
                for name in ("ts", *columns)
            }
        )
        .filter(to_column("stretch") == time_slot("ts", bucket_s))
        .withColumns(
            {
                f"prev_{name}": when(is_within_gap, to_column(f"_prev_{name}"))
                for name in columns
            }
        )
        .drop(*(f"_prev_{name}" for name in ("ts", *columns)))
    )


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str] = (),
    ties: Sequence[Column] = (),
    per_instant: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add ``prev_<column>`` and ``next_<column>`` from the key's adjacent rows, regardless of the time gap.

    Rows are ordered by ``ts``, then ``ties``; the columns must be non-null. A first window computes
    lag and lead within each time bucket. Only rows at a bucket's first and last timestamps are
    shuffled again, to fill in the missing values. ``per_instant`` is applied to both interior and
    boundary rows while they are partitioned by the keys and a new column ``stretch``, avoiding a shuffle.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        lag_columns = {f"prev_{name}": lag(name).over(window) for name in previous}
        return lag_columns | {
            f"next_{name}": lead(name).over(window) for name in following
        }

    bucket_window = Window.partitionBy(*keys, "stretch")
    ordered_window = bucket_window.orderBy("ts", *ties)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_boundary = to_column("ts").isin(
        F.min("ts").over(unbounded_window), F.max("ts").over(unbounded_window)
    )
    # Tied rows must keep the order assigned by the first window.
    boundary_columns = build_lag_lead_columns(
        bucket_window.orderBy("ts", *ties, "_in_stretch")
    )
    bucketed = with_time_bucket(rows).withColumns(
        build_lag_lead_columns(ordered_window) | {"_on_seam": is_boundary}
    )
    boundary_rows = (
        bucketed.withColumn("_in_stretch", row_number().over(ordered_window))
        .filter("_on_seam")
        .withColumn("stretch", lit(_BOUNDARY_BUCKET).cast("bigint"))
        .withColumns(
            {name: coalesce(name, value) for name, value in boundary_columns.items()}
        )
        .drop("_in_stretch")
    )
    return (
        per_instant(bucketed.filter("NOT _on_seam"))
        .union(per_instant(boundary_rows))
        .drop("_on_seam")
    )


def with_previous_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    previous: Sequence[str],
    ties: Sequence[Column],
) -> DataFrame:
    """Add ``prev_<column>`` like :func:`with_neighbours`, for distinct rows skewed on a time bucket or timestamp.

    Uses equal-sized range partitions instead of time buckets, at the cost of one more shuffle.
    The partitions are materialized because a recomputed stage might choose different bounds.
    """
    partitioned = rows.repartitionByRange(*keys, "ts", *ties).withColumn(
        "_range", spark_partition_id()
    )
    partition_window = Window.partitionBy(*keys, "_range").orderBy("ts", *ties)
    lag_columns = {
        f"prev_{name}": lag(name).over(partition_window) for name in previous
    }
    is_boundary = (
        lag("ts").over(partition_window).isNull()
        | lead("ts").over(partition_window).isNull()
    )
    return (
        materialize(partitioned)
        .withColumns(lag_columns | {"_on_seam": is_boundary})
        .withColumn("_range", expr("IF(_on_seam, NULL, _range)"))
        .withColumns(
            {
                name: coalesce(name, boundary_lag)
                for name, boundary_lag in lag_columns.items()
            }
        )
        .drop("_range", "_on_seam")
    )


def sessions(
    rows: DataFrame,
    keys: Sequence[str],
    gap_s: float,
    aggregates: Mapping[str, AggregateSpec],
    since: str = "ts",
) -> DataFrame:
    """Sessionize each key at gaps over ``gap_s`` and return ``start_ts``, ``end_ts`` and the aggregates per session.

    No such gap fits inside a slot of ``gap_s``, so rows are pre-aggregated by slot, and the window
    that detects gaps sees one row per key and slot. An input row may summarize several rows of one
    slot, from the timestamp in the column ``since`` to its ``ts``.
    """
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    is_new_session = lag("end_ts").over(key_window) < expr(
        add_seconds_sql("start_ts", -gap_s)
    )
    return (
        rows.groupBy(time_slot("ts", gap_s).alias("_slot"), *keys)
        .agg(*_partial_aggregates(aggregates, since))
        .withColumn("_after_gap", is_new_session)
        .withColumn("_session", count_if("_after_gap").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*_merge_aggregates(aggregates))
        .drop("_session")
    )


def aggregate_runs(
    rows: DataFrame,
    keys: Sequence[str],
    continues_run: Column,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Like :func:`sessions`, but start a new run at every row for which ``continues_run`` is not true.

    ``rows`` must come from :func:`with_time_bucket` or from :func:`with_recent_previous`, whose
    partitioning is then reused. Only each bucket's last partial run and the one that continues an
    earlier run are merged across buckets.
    """
    bucket_window = Window.partitionBy(*keys, "stretch")
    run_id = col("_run")
    run_start_ts = when(continues_run, None).otherwise(col("ts"))
    return (
        rows.withColumn("_run", F.max(run_start_ts).over(bucket_window.orderBy("ts")))
        .groupBy(*keys, "stretch", "_run")
        .agg(*_partial_aggregates(aggregates))
        .withColumn(
            "stretch", when(run_id < F.max(run_id).over(bucket_window), col("stretch"))
        )
        .withColumn("_run", F.max(run_id).over(bucket_window.orderBy("start_ts")))
        .groupBy(*keys, "stretch", "_run")
        .agg(*_merge_aggregates(aggregates))
        .drop("stretch", "_run")
    )


def _partial_aggregates(
    aggregates: Mapping[str, AggregateSpec], since: str = "ts"
) -> list[Column]:
    time_bounds = [F.min(since).alias("start_ts"), F.max("ts").alias("end_ts")]
    return time_bounds + [
        agg_func(to_column(value)).alias(name)
        for name, (agg_func, value) in aggregates.items()
    ]


def _merge_aggregates(aggregates: Mapping[str, AggregateSpec]) -> list[Column]:
    time_bounds = [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")]
    return time_bounds + [
        agg_func(col(name)).alias(name) for name, (agg_func, _) in aggregates.items()
    ]


def join_as_of(rows: DataFrame, lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Add the key's latest ``lookup`` record at or before each row as the struct ``name``; null if there is none.

    ``lookup`` must be unique per key and ``ts``. Each row is matched within its own time bucket,
    falling back to the latest record from earlier buckets. Both inputs are read twice.
    """
    lookup_struct = struct("ts", *lookup.drop(key, "ts").columns)
    lookup_rows = lookup.select(
        key, "ts", lookup_struct.alias(name), lit(False).alias("_asks")
    )
    combined = with_time_bucket(
        rows.withColumn("_asks", lit(True)).unionByName(
            lookup_rows, allowMissingColumns=True
        )
    )
    prior_buckets_window = (
        Window.partitionBy(key)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_before_bucket = (
        combined.groupBy(key, "stretch")
        .agg(F.max(name).alias(name))
        .select(
            key, "stretch", F.max(name).over(prior_buckets_window).alias("_in_force")
        )
    )
    running_window = (
        Window.partitionBy(key, "stretch")
        .orderBy("ts", "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.join(latest_before_bucket, [key, "stretch"])
        .withColumn(
            name,
            coalesce(last(name, ignorenulls=True).over(running_window), "_in_force"),
        )
        .filter("_asks")
        .select(*rows.columns, name)
    )
