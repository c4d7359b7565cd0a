"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
)

from keelwatch.llm.arrays import (
    combine_hashes,
    to_list_array,
    ranges,
    find_runs,
    to_struct_array,
    slice_text_batches,
    window_hashes,
)
from keelwatch.llm.corpus import (
    ROW_KEY_TYPE,
    total_span_length,
    merge_spans,
    row_key,
    text_or_empty,
)
from keelwatch.llm.text import Words, byte_class
from keelwatch.sources.scratch import materialize

WINDOW_WORDS = 10

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SLICE_BYTES = 1 << 19

# The prefilter bitset uses 64 limbs of 64 bits per benchmark fingerprint, capped at 16 MB.
_BITSET_LIMBS_PER_FINGERPRINT = 64
_MAX_SIEVE_LIMBS = 1 << 21

# `position` is the k-gram's word offset in the text and `lead` is its word offset in `context`.
# `context` covers every window that contains the k-gram.
_FINGERPRINT_FIELDS = (
    "fingerprint bigint, width int, position int, lead int, context array<binary>"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Shorter items must match in full. A-Z are lowercased, and words are runs of ASCII letters,
    digits and non-ASCII characters. Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``,
    the matched ``spans`` as word offsets, the sorted ``item_ids`` and ``row_key``.

    Both sides select the minimum k-gram hash of every window, so matching windows always share a
    fingerprint. After joining on fingerprints, the windows around each candidate are compared word by
    word, which makes the result exact. A size-capped bitset filters out nearly all corpus fingerprints
    before the join; if the benchmark is too large for it, more false positives reach the join.

    Null text has no words, and an item without words matches nothing. A duplicate ``item_id`` is
    listed once; an item with a null id contributes matches but is not listed. Each row is evaluated
    on its own text, even if its ``doc_id`` is null or duplicated.
    """
    items = materialize(_fingerprint_items(benchmark, window))
    width_counts = dict(items.groupBy("width").count().collect())
    doc_fingerprints = materialize(
        _fingerprint_documents(
            docs,
            sorted(width_counts) or [window],
            _build_fingerprint_bitset(items, sum(width_counts.values())),
        )
    )

    matches = (
        doc_fingerprints.select("row_key", inline("prints"))
        .join(items, ["fingerprint", "width"])
        .select(
            "row_key", "item_id", "width", explode(_matching_starts()).alias("start")
        )
        .groupBy("row_key")
        .agg(
            collect_set(
                struct("start", (col("start") + col("width")).alias("stop"))
            ).alias("windows"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumns(
            {"starts": sort_array("windows.start"), "stops": sort_array("windows.stop")}
        )
        .select(
            "row_key",
            "item_ids",
            merge_spans(col("starts"), col("stops")).alias("spans"),
        )
    )
    spans = coalesce("spans", array())
    return doc_fingerprints.join(matches, "row_key", "left").select(
        "row_key.doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        "row_key",
    )


def winnow(
    words: Words, word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the minimum-hash k-grams of all ``width``-word windows and return their text index, start and hash.

    A k-gram is half a window long. Ties go to the leftmost k-gram, so the selection depends only on the window.
    """
    kgram_size = (width + 1) // 2
    kgram_hashes = combine_hashes(window_hashes(word_hashes, kgram_size), width)
    min_offsets = sliding_window_view(
        np.pad(kgram_hashes, (0, width)), width - kgram_size + 1
    ).argmin(axis=1)
    text_ids, window_starts = words.windows(width)
    kgram_starts = window_starts + min_offsets[window_starts]
    run_starts, _ = find_runs(kgram_starts)
    return (
        text_ids[run_starts],
        kgram_starts[run_starts],
        kgram_hashes[kgram_starts[run_starts]],
    )


def _split_words(batch: pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(batch["text"]), _WORD_BYTES)


def _build_fingerprint_structs(
    words: Words,
    width: int,
    text: np.ndarray,
    kgram_starts: np.ndarray,
    fingerprint: np.ndarray,
) -> pa.Array:
    context_starts = np.maximum(kgram_starts - width // 2, words.offsets[text])
    context_sizes = (
        np.minimum(kgram_starts + width, words.offsets[text + 1]) - context_starts
    )
    return to_struct_array(
        fingerprint=fingerprint.view(np.int64),
        width=np.full(len(kgram_starts), width, dtype=np.int32),
        position=(kgram_starts - words.offsets[text]).astype(np.int32),
        lead=(kgram_starts - context_starts).astype(np.int32),
        context=to_list_array(
            words.strings(ranges(context_starts, context_sizes)).cast(pa.binary()),
            context_sizes,
        ),
    )


def _fingerprint_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Compute each benchmark item's distinct fingerprints, capping the window width at the item's word count."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            widths = np.minimum(_split_words(batch).sizes, window)
            for width in np.unique(widths[widths > 0]).tolist():
                items = batch.filter(widths == width)
                words = _split_words(items)
                text_ids, kgram_starts, hashes = winnow(words, words.hashes(), width)
                fingerprints = pa.RecordBatch.from_struct_array(
                    _build_fingerprint_structs(
                        words, width, text_ids, kgram_starts, hashes
                    )
                )
                yield fingerprints.append_column(
                    "item_id", items["item_id"].take(text_ids)
                )

    items = benchmark.select("item_id", text_or_empty())
    return (
        items.mapInArrow(
            fingerprint_batches, f"{_FINGERPRINT_FIELDS}, item_id {items.dtypes[0][1]}"
        )
        .selectExpr(
            "fingerprint",
            "width",
            "item_id",
            "lead AS item_lead",
            "context AS item_context",
        )
        .distinct()
    )


def _build_fingerprint_bitset(items: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a prefilter bitset with the bit for each benchmark fingerprint set."""
    bitset = np.zeros(
        min(_BITSET_LIMBS_PER_FINGERPRINT * n_fingerprints + 1, _MAX_SIEVE_LIMBS),
        dtype=np.int64,
    )
    limbs = (
        items.groupBy(
            (shiftrightunsigned("fingerprint", 6) % len(bitset)).alias("limb")
        )
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitset[limbs["limb"].to_numpy()] = limbs["bits"].to_numpy()
    return bitset.view(np.uint64)


def _fingerprint_documents(
    docs: DataFrame, widths: Sequence[int], bitset: np.ndarray
) -> DataFrame:
    """Return each row's word count and the fingerprints that pass the bitset prefilter."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            words = _split_words(batch)
            word_hashes = words.hashes()
            text_id_chunks, fingerprint_chunks = [], []
            for width in widths:
                text_ids, kgram_starts, hashes = winnow(words, word_hashes, width)
                hits = np.flatnonzero(
                    bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1
                )
                text_id_chunks.append(text_ids[hits])
                fingerprint_chunks.append(
                    _build_fingerprint_structs(
                        words, width, text_ids[hits], kgram_starts[hits], hashes[hits]
                    )
                )
            text_ids = np.concatenate(text_id_chunks)
            fingerprints_by_text = to_list_array(
                pa.concat_arrays(fingerprint_chunks).take(np.argsort(text_ids)),
                np.bincount(text_ids, minlength=len(batch)),
            )
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_words": words.sizes,
                    "prints": fingerprints_by_text,
                }
            )

    schema = f"row_key {ROW_KEY_TYPE}, n_words bigint, prints array<struct<{_FINGERPRINT_FIELDS}>>"
    return docs.select(row_key(), text_or_empty()).mapInArrow(
        fingerprint_batches, schema
    )


def _matching_starts() -> Column:
    """Return the start offsets of the windows around a candidate k-gram that match the benchmark item exactly."""
    doc_offset = col("lead")
    item_offset = col("item_lead")
    width = col("width")

    def window_matches(shift: Column) -> Column:
        words = F.slice("context", doc_offset - shift + 1, width)
        return (size(words) == width) & (
            words == F.slice("item_context", item_offset - shift + 1, width)
        )

    matching_shifts = F.filter(
        sequence(lit(0), least(doc_offset, item_offset)), window_matches
    )
    return transform(matching_shifts, lambda shift: col("position") - shift)
