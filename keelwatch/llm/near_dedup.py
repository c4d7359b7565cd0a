"""Near-duplicate clustering with DartMinHash LSH, verifying every edge against the exact shingle similarity.

Texts that share a band are candidates, but candidate pairs are never enumerated. Each text is first compared with
one pivot, which resolves almost every bucket. A second pass covers only the buckets that still span multiple
components and checks the pairs that could merge them. Comparisons run in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from keelwatch.llm.arrays import (
    to_list_array,
    find_runs,
    slice_text_batches,
    rebatch_by_key,
)
from keelwatch.llm.corpus import ROW_KEY_TYPE, row_key, unicode_text, text_or_empty
from keelwatch.llm.dart_minhash import (
    NO_DART,
    WeightedSets,
    band_keys,
    shingle_counts,
    compute_signatures,
)
from keelwatch.operators.components import connected_components
from keelwatch.sources.scratch import materialize, stored_result

TILE_BYTES = 1 << 20

_SLICE_BYTES = 1 << 19
# Fixed overhead added to each text's byte size, which bounds the number of short texts per tile.
_TEXT_OVERHEAD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, this false negative rate is three in a million at the threshold and under one in a trillion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5


@stored_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Cluster near duplicates transitively and mark the row with the smallest ``doc_id`` in each class as kept.

    Similarity is the Jaccard index of word shingles, weighted by shingle frequency. Text is lowercased
    and split on ASCII whitespace. Returns one row per input row with ``doc_id``, ``class_id``
    (the id of the kept row), ``class_size``, ``kept`` and ``row_key``.

    A text shorter than the shingle size yields one shingle. A text without words matches only its exact
    duplicates, and null is treated as empty. A null ``doc_id`` is kept only if its class has no non-null id.
    Duplicate rows each count towards ``class_size``, and exactly one row per class is ``kept`` even if ids tie.
    """
    rows = materialize(
        _with_band_keys(docs, similarity).withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    first_row = F.min(struct("row_no", "row_key", "size", "bands")).alias("example")
    nodes = (
        rows.groupBy("digest")
        .agg(first_row)
        .select("digest", "example.*")
        .withColumnRenamed("row_no", "node")
    )
    nodes = materialize(nodes)

    candidates = _find_candidate_buckets(nodes)
    texts = materialize(
        docs.select(row_key(), unicode_text())
        .join(
            nodes.join(candidates.select("node").distinct(), "node").hint("merge"),
            "row_key",
        )
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    pivot_edges = _verify_candidates(
        _build_pivot_comparisons(candidates), texts, similarity, tile_bytes
    )
    components = connected_components(pivot_edges)
    cross_edges = _verify_candidates(
        _build_cross_component_comparisons(candidates, components),
        texts,
        similarity,
        tile_bytes,
    )
    if not cross_edges.isEmpty():
        components = connected_components(components.union(cross_edges))

    labels = materialize(_with_components(nodes.select("digest", "node"), components))
    return _assign_representatives(
        rows.join(labels.hint("merge"), "digest").select(
            "row_key", "row_no", "component"
        )
    )


def _with_band_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's text ``digest``, ``size`` and LSH keys (``bands``, empty if the text has no words)."""

    def compute_band_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            shingles = shingle_counts(batch["text"], similarity.shingle_words)
            signatures = compute_signatures(
                shingles, similarity.bands * similarity.band_rows
            )
            has_words = signatures[:, 0] != NO_DART
            bands = to_list_array(
                band_keys(signatures[has_words], similarity.bands).ravel(),
                has_words * similarity.bands,
            )
            yield batch.drop_columns("text").append_column("bands", bands)

    digest = unhex(sha2(text_or_empty(), 256))
    size = octet_length(text_or_empty()).cast("bigint") + _TEXT_OVERHEAD
    texts = docs.select(
        row_key(), digest.alias("digest"), size.alias("size"), unicode_text()
    )
    return texts.mapInArrow(
        compute_band_keys,
        f"row_key {ROW_KEY_TYPE}, digest binary, size bigint, bands array<bigint>",
    )


@stored_result
def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and ``size`` in every multi-node ``bucket``, with the bucket's minimum node as ``pivot``."""
    entries = nodes.select(explode("bands").alias("bucket"), "node", "size")
    bucket_pivots = materialize(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    return entries.join(bucket_pivots.hint("merge"), "bucket")


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components.hint("merge"), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _build_pivot_comparisons(candidates: DataFrame) -> DataFrame:
    """Build one comparison group (``contest``) per pivot, with the nodes that have it as their minimum pivot.

    The pivot is the group's only probe (``challenges``), meaning it is compared with every other member.
    """
    node_pivots = candidates.groupBy("node", "size").agg(
        F.min("pivot").alias("first_pivot"),
        F.max(when(col("pivot") == col("node"), col("node"))).alias("own"),
    )
    group_id = explode(array_distinct(array_compact(array("first_pivot", "own"))))
    entries = node_pivots.select(
        group_id.alias("contest"), "node", "size", col("node").alias("component")
    )
    return entries.withColumn("challenges", col("node") == col("contest"))


def _build_cross_component_comparisons(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Build comparison groups covering every pair of nodes in the same bucket but different components.

    Each such pair has a node outside the bucket's largest component, so only those nodes are probes. Buckets
    with the same largest component share a group, so a text is shuffled once per group instead of once per band.
    """
    sizes = materialize(
        components.groupBy("component").agg(count("*").alias("n_nodes"))
    )
    labelled_nodes = materialize(
        _with_components(
            candidates.drop("pivot"), components.join(sizes.hint("merge"), "component")
        )
    )
    largest_component = F.max(struct("n_nodes", "component"))["component"]
    mixed_buckets = materialize(
        labelled_nodes.groupBy("bucket")
        .agg(
            largest_component.alias("contest"),
            (F.min("component") < F.max("component")).alias("is_mixed"),
        )
        .filter("is_mixed")
    )
    entries = (
        labelled_nodes.join(mixed_buckets.hint("merge"), "bucket")
        .select("contest", "node", "size", "component")
        .distinct()
    )
    return entries.withColumn("challenges", col("component") != col("contest"))


@stored_result
def _verify_candidates(
    entries: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Compare each group's probes with all of its texts and return edges between the components of similar pairs.

    Probes and texts are each hash-partitioned into blocks of about ``tile_bytes``. Each pair of a probe block
    and a text block forms a tile.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(slice_text_batches(batches, _SLICE_BYTES), "tile"):
            edges = np.array(
                list(_find_edges_in_tiles(batch, similarity)), dtype=np.int64
            ).reshape(-1, 2)
            yield pa.record_batch({"one": edges[:, 0], "other": edges[:, 1]})

    def count_blocks(size: Column) -> Column:
        return ceil(F.sum(least(size, lit(tile_bytes))) / tile_bytes)

    entries = materialize(entries)
    grid_shapes = materialize(
        entries.groupBy("contest").agg(
            count_blocks(col("size") * col("challenges").cast("int")).alias("n_rows"),
            count_blocks(col("size")).alias("n_columns"),
        )
    )
    row = pmod(xxhash64("node"), "n_rows")
    column = pmod(xxhash64("node"), "n_columns")
    row_tiles = transform(
        expr("sequence(0, n_columns - 1)"), lambda j: xxhash64("contest", row, j)
    )
    column_tiles = transform(
        expr("sequence(0, n_rows - 1)"), lambda i: xxhash64("contest", i, column)
    )
    assignments = (
        entries.join(grid_shapes.hint("merge"), "contest")
        .withColumns(
            {
                "across": when(col("challenges"), row_tiles).otherwise(array()),
                "down": column_tiles,
            }
        )
        .select("node", "component", inline(_assign_tiles(col("across"), col("down"))))
    )
    tiles = (
        assignments.join(texts.hint("merge"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(compare_batches, "one bigint, other bigint")


def _assign_tiles(probe_tiles: Column, target_tiles: Column) -> Column:
    """Return one struct per tile that a text belongs to, flagging whether the text is a probe in that tile."""

    def tag_tiles(tiles: Column, is_probe: bool) -> Column:
        return transform(
            tiles,
            lambda tile: struct(tile.alias("tile"), lit(is_probe).alias("challenges")),
        )

    return concat(
        tag_tiles(probe_tiles, True),
        tag_tiles(array_except(target_tiles, probe_tiles), False),
    )


def _find_edges_in_tiles(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    sets = shingle_counts(batch["text"], similarity.shingle_words)
    components = batch["component"].to_numpy()
    is_probe = np.asarray(batch["challenges"])
    for start, size in zip(*find_runs(batch["tile"].to_numpy()), strict=True):
        text_slice = slice(start, start + size)
        entry_slice = slice(*np.searchsorted(sets.owner, [start, start + size]))
        tile = WeightedSets(
            size,
            sets.owner[entry_slice] - start,
            sets.element[entry_slice],
            sets.weight[entry_slice],
        )
        yield from _find_spanning_edges(
            tile,
            components[text_slice].copy(),
            is_probe[text_slice],
            similarity.threshold,
        )


def _find_spanning_edges(
    sets: WeightedSets, components: np.ndarray, is_probe: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of edges connecting each probe's component to the components of similar sets."""
    total_weights = np.bincount(sets.owner, sets.weight, sets.count)
    element_ids = pa.array(sets.element).dictionary_encode().indices.to_numpy()
    doc_frequencies = np.bincount(element_ids)
    is_shared = doc_frequencies[element_ids] > 1
    set_ids = sets.owner[is_shared]
    element_ids = element_ids[is_shared].astype(np.intp)
    weights = sets.weight[is_shared].astype(float)
    offsets = np.searchsorted(set_ids, np.arange(sets.count + 1))
    can_reach_threshold = (
        np.bincount(set_ids, weights, sets.count) / total_weights >= threshold
    )

    probe_weights = np.zeros(len(doc_frequencies))
    for probe in np.flatnonzero(is_probe & can_reach_threshold):
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[element_ids[probe_slice]] = weights[probe_slice]
        overlap = np.bincount(
            set_ids, np.minimum(probe_weights[element_ids], weights), sets.count
        )
        probe_weights[element_ids[probe_slice]] = 0
        matches = np.unique(
            components[
                overlap / (total_weights + total_weights[probe] - overlap) >= threshold
            ]
        )
        yield from (
            (components[probe], component)
            for component in matches
            if component != components[probe]
        )
        components[np.isin(components, matches, kind="sort")] = components[probe]


def _assign_representatives(rows: DataFrame) -> DataFrame:
    """Select one representative row per component and use its ``doc_id`` as the ``class_id``."""
    rows = materialize(rows)
    doc_id = col("row_key.doc_id")
    sort_key = struct(doc_id.isNull().alias("is_unnamed"), doc_id, "row_no")
    classes = materialize(
        rows.groupBy("component").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("class_size")
        )
    )
    return rows.join(classes.hint("merge"), "component").select(
        doc_id,
        col("keeper.doc_id").alias("class_id"),
        "class_size",
        (col("keeper.row_no") == col("row_no")).alias("kept"),
        "row_key",
    )
