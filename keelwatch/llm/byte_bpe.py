"""Byte-level BPE encoding and decoding using Spark higher-order functions and constant lookup tables."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    arrays_zip,
    bitwise_not,
    coalesce,
    col,
    concat,
    desc,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from keelwatch.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
    slice_text_batches,
)
from keelwatch.llm.corpus import doc_id, unicode_text
from keelwatch.llm.text import Bytes, binary_array

# Pre-tokenization regex used with the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 4 << 20
MAX_FOLD_WORD_BYTES = 512
SAMPLE_ROWS = 20_000

# Size limits for the common-word lookup table, which is sent to every task.
_COMMON_WORDS, _COMMON_WORD_BYTES = 250_000, 24

Ranks = Mapping[bytes, int]

# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = np.isin(
    np.arange(256), [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_SLICE_BYTES, _PHRASES_AT_ONCE = 1 << 20, 1 << 15

# During merging, each token is packed into one long (a "cell"): the rank of its merge with the next token in
# the high bits and its id in the low bits. A word's minimum cell is therefore its highest-priority pair.
_ID_BITS = 24
_NO_ID = (1 << _ID_BITS) - 1
_NO_MERGE = _NO_ID << _ID_BITS

# Each byte of a word is encoded as ``byte * 257 + next byte``. The last byte uses this sentinel as its next byte.
_WORD_END = 256

_WORD_TYPE = "struct<bytes: array<int>, ids: array<int>>"
_BLOCKS_SCHEMA = f"words array<{_WORD_TYPE}>, docs array<struct<doc_id: bigint, word_nos: array<int>>>"


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a token-to-rank mapping. Ranks also serve as token ids."""
    lines = (
        line.rpartition(b" ")
        for line in Path(rank_file).read_bytes().splitlines()
        if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if (
        any(bytes([value]) not in ranks for value in range(256))
        or max(ranks.values()) >= _NO_ID
    ):
        raise ValueError(
            f"{rank_file} must rank every single byte, and have ranks under {_NO_ID}"
        )
    return ranks


def encode(
    docs: DataFrame,
    ranks: Ranks,
    block_bytes: int = BLOCK_BYTES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching ``tiktoken`` without special tokens.

    Each task packs its texts into blocks of about ``block_bytes``, dictionary-encoded by word. Spark folds
    the merges over each distinct word in a block once and looks up the results, so no text is shuffled,
    regardless of word frequency. As an optimization that does not affect the output, ids are precomputed
    in two cases. The most common words in a sample of about ``sample_rows`` rows are encoded once for all
    blocks. The rare words longer than :data:`MAX_FOLD_WORD_BYTES` use an equivalent heap-based merge,
    because the fold takes quadratic time.

    Null text is treated as empty and produces no ids. Each row is encoded independently, regardless of ``doc_id``.
    """
    texts = docs.select(doc_id(), unicode_text())
    apply_merges = _build_merge_fold(docs.sparkSession, ranks)
    common_words = _encode_common_words(texts, apply_merges, sample_rows)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, block_bytes):
            words, word_nos = _distinct_words(batch)
            ids = _precompute_word_ids(words, common_words, ranks)
            words = to_struct_array(
                bytes=_byte_pairs(pc.if_else(ids.is_null(), words, "")), ids=ids
            )
            # Release unused Arrow memory, because JVM memory usage peaks while it encodes this block.
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                _to_single_row(
                    words=words,
                    docs=to_struct_array(doc_id=batch["doc_id"], word_nos=word_nos),
                )
            )

    def assemble_doc(doc: Column) -> Column:
        ids = flatten(
            transform(doc["word_nos"], lambda word_no: col("word_ids")[word_no])
        )
        return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

    return apply_merges(texts.mapInArrow(pack_blocks, _BLOCKS_SCHEMA)).select(
        inline(transform("docs", assemble_doc))
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into the binary column ``decoded``. Null input returns null, and unknown ids are skipped."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    lookup_df = _build_constants_df(
        encoded.sparkSession,
        pieces=pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1))),
    )
    # Casts between binary and string preserve the bytes, and array_join concatenates in linear time.
    lookup_df = lookup_df.select(col("constants.pieces").cast("array<string>"))
    pieces = transform("ids", lambda token_id: get("decoded", token_id))
    return encoded.withColumn("decoded", lookup_df.scalar()).withColumn(
        "decoded", array_join(pieces, "").cast("binary")
    )


def _encode_common_words(
    texts: DataFrame, apply_merges: Callable[[DataFrame], DataFrame], sample_rows: int
) -> pa.Table:
    """Build a lookup table of ``word`` and ``ids`` for the most common words in a sample.

    The table is empty if the sample would cover more than half of the rows.
    """

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch({"word": _distinct_words(batch)[0]})

    def pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            null_ids = pa.nulls(len(batch), pa.list_(pa.int32()))
            words = to_struct_array(bytes=_byte_pairs(batch["word"]), ids=null_ids)
            yield pa.record_batch(_to_single_row(words=words, spellings=batch["word"]))

    sample_fraction = sample_rows / max(texts.count(), 1)
    if sample_fraction > 0.5:
        return pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()
    return (
        texts.sample(sample_fraction, seed=0)
        .mapInArrow(extract_words, "word string")
        .filter(octet_length("word") <= _COMMON_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"))
        .limit(_COMMON_WORDS)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .select("word")
        .mapInArrow(pack_words, f"words array<{_WORD_TYPE}>, spellings array<string>")
        .transform(apply_merges)
        .select(inline(arrays_zip("spellings", "word_ids")).alias("word", "ids"))
        .toArrow()
    )


def _build_merge_fold(
    spark: SparkSession, ranks: Ranks
) -> Callable[[DataFrame], DataFrame]:
    """Build a DataFrame transform that replaces the ``words`` array with its encoded ``word_ids``.

    Spark interprets lambda expressions node by node, so each value is evaluated only once and the
    lookup tables store precomputed cells.
    """
    merges = _merges(ranks)
    sentinel_id = max(ranks.values()) + 1
    byte_ids = [ranks[bytes([value])] for value in range(256)]
    pairs = ((left, right) for left in byte_ids for right in [*byte_ids, sentinel_id])
    constants = _build_constants_df(
        spark,
        first_cells=pa.array(
            merges.get(pair, _NO_ID) << _ID_BITS | pair[0] for pair in pairs
        ),
        rank_map=_build_rank_map(merges, sentinel_id),
    )
    # Pad both ends of each word with a sentinel token that never merges, so every pair has neighbours.
    sentinel = array(lit(_NO_MERGE | sentinel_id))

    def encode_word(word: Column, first_cells: Column, rank_map: Column) -> Column:
        cells = concat(
            sentinel, transform(word, lambda pair: first_cells[pair]), sentinel
        )
        return aggregate(
            word,
            cells,
            lambda cells, _: _merge_best_pair(cells, rank_map),
            _cells_to_ids,
        )

    def encode_words(*tables: Column) -> Column:
        return transform(
            "words",
            lambda word: coalesce(word["ids"], encode_word(word["bytes"], *tables)),
        )

    def bind_and_encode(tables: Column) -> Column:
        return _let(
            tables["first_cells"],
            lambda cells: _let(
                tables["rank_map"], lambda rank_map: encode_words(cells, rank_map)
            ),
        )

    def apply_merges(blocks: DataFrame) -> DataFrame:
        with_tables = blocks.withColumn("constants", constants.scalar())
        return with_tables.withColumn(
            "word_ids", _let(col("constants"), bind_and_encode)
        ).drop("words", "constants")

    return apply_merges


def _merge_best_pair(cells: Column, rank_map: Column) -> Column:
    """Merge the leftmost pair with the lowest rank, if any, and update the merge ranks on both sides of the new token."""

    def merge_at(pos: Column, token: Column) -> Column:
        left = cells[pos - 2].bitwiseAND(_NO_ID)
        right = cells[pos + 1].bitwiseAND(_NO_ID)
        prev_cell = coalesce(
            rank_map[left.bitwiseXOR(token)][bitwise_not(token)],
            cells[pos - 2].bitwiseOR(_NO_MERGE),
        )
        new_cell = coalesce(
            rank_map[right.bitwiseXOR(token)][token], token.bitwiseOR(_NO_MERGE)
        )
        return concat(
            F.slice(cells, 1, pos - 2),
            array(prev_cell, new_cell),
            F.slice(cells, pos + 2, MAX_FOLD_WORD_BYTES),
        )

    def try_merge(best_cell: Column) -> Column:
        best_pos = array_position(cells, best_cell).cast("int")
        rank = shiftright(best_cell, _ID_BITS)
        merged = _let(
            best_pos, lambda pos: _let(rank, lambda token: merge_at(pos, token))
        )
        return when(best_cell < _NO_MERGE, merged).otherwise(cells)

    return _let(array_min(cells), try_merge)


def _cells_to_ids(cells: Column) -> Column:
    return transform(
        F.slice(cells, 2, size(cells) - 2),
        lambda cell: cell.bitwiseAND(_NO_ID).cast("int"),
    )


def _merges(ranks: Ranks) -> dict[tuple[int, int], int]:
    """Recover the pair of ids that forms each token by running BPE on its bytes until two tokens remain."""
    splits = (
        (_merge_with_heap(token, ranks, min_tokens=2), rank)
        for token, rank in ranks.items()
        if len(token) > 1
    )
    return {(pair[0], pair[1]): rank for pair, rank in splits if len(pair) == 2}


def _build_rank_map(merges: Mapping[tuple[int, int], int], max_id: int) -> pa.Array:
    """Build a lookup table of each pair's cell, keyed by both ``[left ^ right][left]`` and ``[left ^ right][~right]``.

    Spark map lookups are linear scans, so the entries are bucketed into many small maps.
    """
    left, right = np.array(list(merges), dtype=np.int64).reshape(-1, 2).T
    cells = np.tile(np.fromiter(merges.values(), np.int64) << _ID_BITS | left, 2)
    buckets = np.tile(left ^ right, 2)
    keys = np.concatenate([left, ~right])
    order = np.lexsort([cells, buckets])
    offsets = sizes_to_offsets(np.bincount(buckets, minlength=1 << max_id.bit_length()))
    return pa.MapArray.from_arrays(offsets, keys[order], cells[order])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once by aggregating over an empty array."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _build_constants_df(spark: SparkSession, **tables: pa.Array) -> DataFrame:
    """Build a single-row DataFrame with a ``constants`` struct, for use as a scalar subquery.

    Spark turns the subquery into a literal at execution time. A plain literal would include the whole
    table in every query plan string, costing hundreds of megabytes.
    """
    return spark.createDataFrame(
        pa.table({"constants": to_struct_array(**_to_single_row(**tables))})
    )


def _to_single_row(**columns: pa.Array) -> dict[str, pa.Array]:
    return {
        name: to_list_array(values, [len(values)]) for name, values in columns.items()
    }


def _distinct_words(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
    """Return the distinct matches of the split pattern, and each text as a list of indices into them.

    The pattern runs once per distinct phrase, skipping phrases that are trivially a single word.
    """
    phrases = pa.chunked_array(
        _split_phrases(part["text"])
        for part in slice_text_batches([batch], _SLICE_BYTES)
    )
    encoded = pc.list_flatten(phrases).dictionary_encode().combine_chunks()
    is_word = np.asarray(pc.match_substring_regex(encoded.dictionary, r"\A ?\pL+\z"))
    single_words = encoded.dictionary.filter(is_word)
    to_split = encoded.dictionary.filter(~is_word)

    split = regex.compile(SPLIT_PATTERN).findall
    parts = [to_list_array(single_words, np.ones(len(single_words), dtype=int))]
    for start in range(0, len(to_split), _PHRASES_AT_ONCE):
        parts.append(
            pa.array(
                map(split, to_split[start : start + _PHRASES_AT_ONCE].to_pylist()),
                parts[0].type,
            )
        )
    matches = pa.concat_arrays(parts).take(
        np.where(is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word))
        - 1
    )

    words = matches.flatten().dictionary_encode()
    phrase_word_nos = pa.ListArray.from_arrays(matches.offsets, words.indices).take(
        encoded.indices
    )
    text_offsets = phrase_word_nos.offsets.take(
        sizes_to_offsets(pc.list_value_length(phrases).to_numpy())
    )
    return words.dictionary, pa.ListArray.from_arrays(
        text_offsets, phrase_word_nos.values
    )


def _split_phrases(texts: pa.Array) -> pa.Array:
    """Split each text before every space followed by non-whitespace, where a split pattern match always starts."""
    text_bytes = Bytes.of(texts)
    is_phrase_start = text_bytes.data[:-1] == ord(" ")
    is_phrase_start[is_phrase_start] = ~_WHITESPACE_LEAD_BYTES[
        text_bytes.data[1:][is_phrase_start]
    ]
    is_phrase_start[text_bytes.offsets[1:] - 1] = False
    is_phrase_start[text_bytes.offsets] = True
    phrase_offsets = np.flatnonzero(is_phrase_start)
    phrases = (
        binary_array(text_bytes.data, phrase_offsets)
        .cast(pa.binary())
        .view(pa.string())
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(phrase_offsets, text_bytes.offsets), phrases
    )


def _precompute_word_ids(
    words: pa.Array, common_words: pa.Table, ranks: Ranks
) -> pa.Array:
    """Return token ids for words that are common or too long for the fold, and null for all other words."""
    long_words = words.filter(pc.greater(pc.binary_length(words), MAX_FOLD_WORD_BYTES))
    long_ids = pa.array(
        [_merge_with_heap(word.encode(), ranks) for word in long_words.to_pylist()],
        pa.list_(pa.int32()),
    )
    known_words = pa.concat_arrays([long_words, *common_words["word"].chunks])
    return pa.concat_arrays(
        [long_ids, *common_words["ids"].cast(long_ids.type).chunks]
    ).take(pc.index_in(words, known_words))


def _byte_pairs(words: pa.Array) -> pa.Array:
    word_bytes = Bytes.of(words)
    next_bytes = word_bytes.data[1 : len(word_bytes.content) + 1].astype(np.int32)
    next_bytes[word_bytes.offsets[1:][word_bytes.sizes > 0] - 1] = _WORD_END
    return to_list_array(
        word_bytes.content * np.int32(_WORD_END + 1) + next_bytes, word_bytes.sizes
    )


def _merge_with_heap(word: bytes, ranks: Ranks, min_tokens: int = 1) -> list[int]:
    """Apply BPE merges in ``O(n log n)`` time using a heap.

    ``stops[i]`` is the end offset of the token starting at ``i``, or ``None`` if no token starts there.
    """
    stops: list[int | None] = [*range(1, len(word) + 1), None]
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        middle = stops[start]
        if middle and (stop := stops[middle]) and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, middle, stop))

    for start in range(len(word)):
        push_candidate(start)
    n_tokens = len(word)
    while heap and n_tokens > min_tokens:
        _, start, middle, stop = heapq.heappop(heap)
        if stops[start] == middle and stops[middle] == stop:
            stops[start], stops[middle], prev_starts[stop] = stop, None, start
            n_tokens -= 1
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]
