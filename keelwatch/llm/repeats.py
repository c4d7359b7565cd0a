"""Shared Spark job for byte- and word-level substring deduplication: remove windows found in an earlier document.

Shuffling every window would move fifty times the corpus size. Instead, a :class:`Matcher` assigns each
window an anchor, a key that depends only on its content and is usually shared by neighbouring windows.
Consecutive windows with the same anchor form a segment, so equal windows lie in segments with equal anchors.

1. Shuffle the anchors without their text to find those shared by several documents. Other text is never compared.
2. Group the segments of those anchors into one bucket per anchor, where the matcher compares windows exactly.
3. Salt hot anchors across several buckets. Only the earliest occurrences in each bucket can be the earliest
   overall; these are reshuffled by window, which avoids skew from both many copies and many variants.
4. Join the duplicate spans back to their rows and remove them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    sort_array,
)

from keelwatch.llm.arrays import (
    combine_hashes,
    group_minima,
    sizes_to_group_ids,
    ranges,
    find_runs,
    slice_text_batches,
    rebatch_by_key,
    window_hashes,
)
from keelwatch.llm.corpus import (
    SPANS_TYPE,
    total_span_length,
    merge_spans,
    row_key,
    text_or_empty,
)
from keelwatch.llm.text import Bytes, Words
from keelwatch.session import with_settings
from keelwatch.sources.scratch import materialize, scratch_scope, stored_result

BUCKET_SEGMENTS = 2048

_SEGMENT_WINDOWS = 256
_SLICE_BYTES = 1 << 18
_SAMPLED_PER_BUCKET = 32
_MAX_HOT_ANCHORS = 2_000_000

# For large tasks, a bucket may grow by this factor, capped at this fraction of an average task's segments.
_BUCKET_GROWTH, _BUCKET_TASK_SHARE = 8, 1 / 16

_ROW_KEY_COLUMNS = ["doc_id", "row_hash"]
_SEGMENTS_SCHEMA = (
    "bucket bigint, parts int, doc_id bigint, row_hash bigint, start int, text binary"
)
# Null text marks a confirmed duplicate. Other rows are unresolved: their windows are the earliest in one salted bucket.
_MATCH_RESULTS_SCHEMA = (
    "parts int, doc_id bigint, row_hash bigint, start int, stop int, text binary"
)


@dataclass(frozen=True)
class Matcher:
    """Strategy for finding equal windows of ``window`` units.

    ``anchors(units, window)`` returns the anchor of the window at each unit. ``classes(units, first, groups,
    window)`` assigns equivalence class IDs to the windows at ``first``: equal windows in the same group always
    share an ID, and unequal windows never do.
    """

    window: int
    units: Callable[[pa.Array], Bytes | Words]
    anchors: Callable[[Bytes | Words, int], np.ndarray]
    classes: Callable[[Bytes | Words, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class _HotAnchors:
    """The sorted anchors that are too frequent for one bucket, and the number of salted buckets for each."""

    anchors: np.ndarray
    parts: np.ndarray

    def parts_of(self, anchors: np.ndarray) -> np.ndarray:
        if not len(self.anchors):
            return np.ones(len(anchors), dtype=np.int32)
        idx = np.searchsorted(self.anchors[:-1], anchors)
        return np.where(self.anchors[idx] == anchors, self.parts[idx], 1)


def remove_repeats(
    docs: DataFrame, matcher: Matcher, bucket_segments: int = BUCKET_SEGMENTS
) -> DataFrame:
    """Deduplicate each row, returning ``doc_id``, ``n_units``, ``n_removed``, removed ``spans`` and ``kept`` bytes."""
    if matcher.window < 1 or bucket_segments < 2:
        raise ValueError("a window needs one unit and a bucket two segments at least")

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            units = matcher.units(batch["text"])
            start, stop = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
            text_start = np.repeat(units.offsets[:-1], batch["spans"].value_lengths())
            keep_mask = np.ones(units.offsets[-1], dtype=bool)
            keep_mask[ranges(text_start + start, stop - start)] = False
            deduped_text = units.joined(keep_mask).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": units.sizes,
                    "spans": batch["spans"],
                    "kept": deduped_text,
                }
            )

    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text")).select(
        "row_key.*", "text"
    )
    spans = _find_repeated_spans(
        texts.filter(col("doc_id").isNotNull()), matcher, bucket_segments
    )
    return (
        texts.join(spans.hint("merge"), _ROW_KEY_COLUMNS, "left")
        .select("doc_id", "text", coalesce("spans", array()).alias("spans"))
        .mapInArrow(
            remove_spans,
            f"doc_id bigint, n_units bigint, spans {SPANS_TYPE}, kept binary",
        )
        .select(
            "doc_id",
            "n_units",
            total_span_length("spans").alias("n_removed"),
            "spans",
            "kept",
        )
    )


@stored_result
def _find_repeated_spans(
    texts: DataFrame, matcher: Matcher, bucket_segments: int
) -> DataFrame:
    with scratch_scope():
        hot_anchors = _estimate_hot_anchors(texts, matcher, bucket_segments)
    # The segments overlap and form the job's largest table, which justifies the stronger compression codec.
    with with_settings(
        texts.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        segments = _find_shared_segments(texts, matcher, hot_anchors)
    round_results = [_compare(segments, matcher)]
    while hot_anchors.parts.max(initial=1) > bucket_segments ** (
        len(round_results) - 1
    ):
        unresolved = round_results[-1].filter(col("text").isNotNull())
        round_results.append(
            _compare(_explode_windows(unresolved, matcher, bucket_segments), matcher)
        )
    return (
        reduce(DataFrame.union, round_results)
        .filter(col("text").isNull())
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(
            *(
                sort_array(collect_list(column)).alias(column)
                for column in ("start", "stop")
            )
        )
        .select(
            *_ROW_KEY_COLUMNS, merge_spans(col("start"), col("stop")).alias("spans")
        )
    )


def _split_segments(
    units: Bytes | Words, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first unit, window count and anchor of every segment."""
    anchors = matcher.anchors(units, matcher.window).view(np.int64)
    window_stops = np.maximum(
        units.offsets[1:] - matcher.window + 1, units.offsets[:-1]
    )
    is_boundary = np.ones(len(anchors) + 1, dtype=bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[units.offsets] = is_boundary[window_stops] = True
    bounds = np.flatnonzero(is_boundary)

    n_segments = -(-np.diff(bounds) // _SEGMENT_WINDOWS)
    first = (
        np.repeat(bounds[:-1], n_segments) + ranges(0, n_segments) * _SEGMENT_WINDOWS
    )
    counts = np.diff(first, append=len(anchors))
    text_idx = np.searchsorted(units.offsets, first, side="right") - 1
    in_bounds = first < window_stops[text_idx]
    return (
        text_idx[in_bounds],
        first[in_bounds],
        counts[in_bounds],
        anchors[first[in_bounds]],
    )


def _anchor_rows(
    texts: DataFrame, matcher: Matcher, excluded_anchors: _HotAnchors
) -> DataFrame:
    """Return the row key and ``anchor`` of every segment whose anchor is not in ``excluded_anchors``."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            text_idx, _, _, anchors = _split_segments(
                matcher.units(batch["text"]), matcher
            )
            rows = (
                batch.select(_ROW_KEY_COLUMNS)
                .take(text_idx)
                .append_column("anchor", pa.array(anchors))
            )
            yield rows.filter(excluded_anchors.parts_of(anchors) == 1)

    return texts.mapInArrow(
        extract_anchors, "doc_id bigint, row_hash bigint, anchor bigint"
    )


def _estimate_hot_anchors(
    texts: DataFrame, matcher: Matcher, bucket_segments: int
) -> _HotAnchors:
    """Estimate which anchors would cause task skew and need salting across several buckets.

    Sampling only affects partitioning, never the result. ``_MAX_HOT_ANCHORS`` bounds the data sent to every
    task; an anchor beyond that cap is compared in one bucket and has under a two-millionth of all segments.
    """
    fraction = min(_SAMPLED_PER_BUCKET / bucket_segments, 1.0)
    sampled = _anchor_rows(
        texts.sample(fraction, seed=0), matcher, _HotAnchors(np.empty(0), np.empty(0))
    )
    size = col("size")
    anchor_sizes = materialize(
        sampled.groupBy("anchor").agg((count("*") / fraction).alias("size"))
    )
    total, n_large = anchor_sizes.agg(
        F.sum(size), count_if(size > bucket_segments)
    ).first()

    segments_per_task = (total or 0) / int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    limit = min(
        max(segments_per_task * _BUCKET_TASK_SHARE, bucket_segments),
        bucket_segments * _BUCKET_GROWTH,
    )
    hot_anchors = anchor_sizes.filter(size > limit).select(
        "anchor", ceil(size / limit).cast("int").alias("parts")
    )
    if n_large > _MAX_HOT_ANCHORS:
        hot_anchors = hot_anchors.orderBy(desc("parts")).limit(_MAX_HOT_ANCHORS)
    table = hot_anchors.toArrow().sort_by("anchor")
    return _HotAnchors(table["anchor"].to_numpy(), table["parts"].to_numpy())


def _find_shared_anchors(
    texts: DataFrame, matcher: Matcher, crowds: _HotAnchors
) -> DataFrame:
    """Return each row's anchors that are ``shared`` with another document. Hot anchors skip this check."""
    anchor_window = Window.partitionBy("anchor")
    return materialize(
        _anchor_rows(texts, matcher, crowds)
        .withColumn(
            "several",
            F.min("doc_id").over(anchor_window) < F.max("doc_id").over(anchor_window),
        )
        .filter("several")
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(collect_list("anchor").alias("shared"))
    )


@stored_result
def _find_shared_segments(
    texts: DataFrame, matcher: Matcher, crowds: _HotAnchors
) -> DataFrame:
    """Return the segments whose anchor is shared or hot, after deduplicating the input rows."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            units = matcher.units(batch["text"])
            text_idx, first, counts, anchors = _split_segments(units, matcher)
            parts = crowds.parts_of(anchors)
            is_candidate = (parts > 1) | np.asarray(
                pc.is_in(anchors, batch["shared"].flatten())
            )
            stop = first + counts + matcher.window - 1
            yield _build_salted_segments(
                batch,
                units,
                *(
                    column[is_candidate]
                    for column in (text_idx, first, stop, anchors, parts)
                ),
            )

    distinct_texts = texts.groupBy(*_ROW_KEY_COLUMNS).agg(F.first("text").alias("text"))
    shared_anchors = _find_shared_anchors(texts, matcher, crowds)
    return distinct_texts.join(
        shared_anchors.hint("merge"), _ROW_KEY_COLUMNS, "left"
    ).mapInArrow(extract_segments, _SEGMENTS_SCHEMA)


def _explode_windows(
    segments: DataFrame, matcher: Matcher, bucket_segments: int
) -> DataFrame:
    """Explode segments into one row per window, keyed by its content hash and salted across fewer buckets."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            units = matcher.units(batch["text"])
            text_idx, first = units.windows(matcher.window)
            keys = window_hashes(units.hashes(), matcher.window)[first]
            parts = -(-batch["parts"].to_numpy()[text_idx] // bucket_segments)
            base_offset = batch["start"].to_numpy()[text_idx]
            yield _build_salted_segments(
                batch,
                units,
                text_idx,
                first,
                first + matcher.window,
                keys,
                parts,
                base_offset,
            )

    return segments.mapInArrow(explode_batches, _SEGMENTS_SCHEMA)


def _build_salted_segments(
    batch: pa.RecordBatch,
    units: Bytes | Words,
    text: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
    keys: np.ndarray,
    parts: np.ndarray,
    base_offset: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build a segment row for each range of units, assigned to one of its key's ``parts`` salted buckets."""
    row_hash = batch["row_hash"].to_numpy()[text]
    start = first - units.offsets[text] + base_offset
    salt = combine_hashes(row_hash.view(np.uint64), start) % parts.astype(np.uint64)
    return pa.record_batch(
        {
            "bucket": combine_hashes(keys.view(np.uint64), salt).view(np.int64),
            "parts": parts,
            "doc_id": batch["doc_id"].take(text),
            "row_hash": row_hash,
            "start": start.astype(np.int32),
            "text": units.excerpts(first, stop).cast(pa.binary()),
        }
    )


def _compare(segments: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the match results for every bucket. Each distinct text is searched once, for its earliest document."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            slice_text_batches(batches, 4 * _SLICE_BYTES), "bucket"
        ):
            encoded = batch["text"].dictionary_encode()
            units = matcher.units(encoded.dictionary)
            text_codes = encoded.indices.to_numpy()
            min_doc_ids = group_minima(text_codes, batch["doc_id"].to_numpy())
            is_duplicate = min_doc_ids < batch["doc_id"].to_numpy()
            yield _build_match_results(
                batch.filter(is_duplicate), 0, units.sizes[text_codes[is_duplicate]]
            )

            _, first_rows = np.unique(text_codes, return_index=True)
            runs = _classify_window_runs(
                units,
                batch["bucket"].to_numpy()[first_rows],
                min_doc_ids[first_rows],
                matcher,
            )
            yield from _runs_to_match_results(
                batch.filter(~is_duplicate), text_codes[~is_duplicate], units, *runs
            )

    return materialize(
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(compare_batches, _MATCH_RESULTS_SCHEMA)
    )


def _classify_window_runs(
    units: Bytes | Words, buckets: np.ndarray, doc_ids: np.ndarray, matcher: Matcher
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs by duplicate status. Returns each run's text index, first unit, size and status."""
    text_idx, first = units.windows(matcher.window)
    _, bucket_sizes = find_runs(buckets)
    is_candidate = np.repeat(bucket_sizes > 1, bucket_sizes)[text_idx]
    classes = matcher.classes(
        units, first[is_candidate], buckets[text_idx[is_candidate]], matcher.window
    )
    window_doc_ids = doc_ids[text_idx]
    is_duplicate = np.zeros(len(text_idx), dtype=bool)
    is_duplicate[is_candidate] = (
        group_minima(classes, window_doc_ids[is_candidate])
        < window_doc_ids[is_candidate]
    )
    run_starts, counts = find_runs(text_idx, is_duplicate)
    return (
        text_idx[run_starts],
        first[run_starts],
        counts + matcher.window - 1,
        is_duplicate[run_starts],
    )


def _runs_to_match_results(
    segments: pa.RecordBatch,
    text_codes: np.ndarray,
    units: Bytes | Words,
    text: np.ndarray,
    *run_columns: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's match results from the runs that :func:`_classify_window_runs` found in its text."""
    counts = np.bincount(text)[text_codes]
    segment_idx = sizes_to_group_ids(counts)
    run_idx = ranges(np.searchsorted(text, text_codes), counts)
    first, sizes, is_duplicate = (column[run_idx] for column in run_columns)
    offsets = first - units.offsets[text[run_idx]]
    yield _build_match_results(
        segments.take(segment_idx[is_duplicate]),
        offsets[is_duplicate],
        sizes[is_duplicate],
    )

    is_unresolved = ~is_duplicate & (segments["parts"].to_numpy()[segment_idx] > 1)
    texts = units.excerpts(first[is_unresolved], (first + sizes)[is_unresolved])
    yield _build_match_results(
        segments.take(segment_idx[is_unresolved]),
        offsets[is_unresolved],
        sizes[is_unresolved],
        texts,
    )


def _build_match_results(
    segments: pa.RecordBatch,
    offsets: np.ndarray | int,
    sizes: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build one match result per segment, covering ``sizes`` units starting at ``offsets`` within the segment."""
    start = (segments["start"].to_numpy() + offsets).astype(np.int32)
    texts = pa.nulls(len(segments)) if texts is None else texts
    span = {
        "start": start,
        "stop": start + sizes.astype(np.int32),
        "text": texts.cast(pa.binary()),
    }
    return pa.record_batch(
        {name: segments[name] for name in ("parts", *_ROW_KEY_COLUMNS)} | span
    )
