"""Deterministic, size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from keelwatch.llm.corpus import doc_id, row_key, unicode_text, text_or_empty

_SAMPLING_RANGE = 1 << 53


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Return the ``label`` and full ``text`` of up to ``max_rows`` documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. The sample is stratified:
    both limits are split equally across labels so that rare classes are represented. Documents are sampled by
    a hash of their id, so the result is independent of partitioning. Repeated rows are deduplicated.
    """
    spark = docs.sparkSession
    labels = labels.select(doc_id(), "label").dropna()
    label_counts = labels.groupBy("label").count().limit(max_rows + 1).toArrow()
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")

    # Order rows by their expected rank within their label, so the first rows are balanced across labels.
    expected_rank = (
        pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE * col("count")
    )
    sampled_labels = (
        labels.join(broadcast(spark.createDataFrame(label_counts)), "label")
        .select("doc_id", "label", expected_rank.alias("turn"))
        .filter(col("turn") < max_rows / max(len(label_counts), 1))
        .distinct()
        .orderBy("turn", "label")
        .limit(max_rows)
    )
    doc_sizes = docs.select(
        row_key(), octet_length(text_or_empty()).alias("size")
    ).select("row_key.*", "size")
    candidates = doc_sizes.join(broadcast(sampled_labels), "doc_id").distinct()
    candidates = (
        candidates.orderBy("turn", "label", "row_hash").limit(max_rows).toArrow()
    )

    selected = candidates.filter(
        _take_within_budget(candidates, max_bytes // max(len(label_counts), 1))
    )
    texts = docs.select(row_key(), unicode_text()).select("row_key.*", "text")
    sample = (
        texts.join(broadcast(spark.createDataFrame(selected)), ["doc_id", "row_hash"])
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("row_hash", "ascending"), ("label", "ascending")])
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("label", "text")}
    )


def _take_within_budget(candidates: pa.Table, max_bytes_per_label: int) -> pa.Array:
    """Return a mask that selects candidates in order, skipping any that would exceed their label's byte budget."""
    used_bytes: Counter = Counter()
    mask = []
    for label, size in zip(
        candidates["label"].to_pylist(), candidates["size"].to_pylist(), strict=True
    ):
        mask.append(used_bytes[label] + size <= max_bytes_per_label)
        used_bytes[label] += size * mask[-1]
    return pa.array(mask, pa.bool_())
