"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

ROW_KEY_TYPE = "struct<doc_id: bigint, row_hash: bigint>"
SPANS_TYPE = "array<struct<start: int, stop: int>>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def unicode_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD, for character-level processing."""
    return make_valid_utf8(text_or_empty()).alias("text")


def row_key() -> Column:
    """Build a non-null join key that identifies a row by both its id and its text."""
    return struct(
        doc_id(), xxhash64(doc_id(), text_or_empty()).alias("row_hash")
    ).alias("row_key")


def filter_by_row_keys(
    docs: DataFrame, keys_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose :func:`row_key` is in ``keys_df``. With ``once``, deduplicate by key."""
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    if once:
        keyed_docs = keyed_docs.dropDuplicates(["row_key"])
    return keyed_docs.join(
        keys_df.select("row_key").hint("merge"), "row_key", "left_semi"
    ).select("row.*")


def merge_spans(starts: Column, stops: Column) -> Column:
    """Merge overlapping or adjacent half-open spans, given their starts and stops as two sorted arrays."""
    merged_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(stops, i - 1), lit(True))
    )
    merged_stops = F.filter(
        stops, lambda stop, i: coalesce(stop < get(starts, i + 1), lit(True))
    )
    return arrays_zip(merged_starts, merged_stops).cast(SPANS_TYPE)


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
