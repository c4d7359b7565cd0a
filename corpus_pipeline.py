"""Corpus pipeline from raw documents to token ids: language filtering, deduplication, decontamination, encoding.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last only
filter ``docs``, preserving its columns and values. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from keelwatch.llm.byte_bpe import decode, encode, read_ranks
from keelwatch.llm.corpus import (
    read_corpus_table,
    filter_by_row_keys,
    tokenizer_path,
    text_or_empty,
)
from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.exact_dedup import mark_exact_duplicates
from keelwatch.llm.language_id import language_of_text, train_language_model
from keelwatch.llm.near_dedup import near_duplicate_classes
from keelwatch.llm.queries import BYTE_BPE_FILE
from keelwatch.sources.scratch import stored_result

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one language, using a model trained on their ``lang`` column.

    Texts that are null or contain no letters are dropped. If no row has a ``lang`` label, all other rows are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(language_of_text(model)["score"] >= MIN_LANGUAGE_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id``. Null and empty texts are treated as equal."""
    return (
        mark_exact_duplicates(docs, carry=docs.columns).filter("kept").select("doc.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster. Identical rows are kept only once."""
    return filter_by_row_keys(
        docs, near_duplicate_classes(docs).filter("kept"), once=True
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that quote an item in the ``benchmark`` table. Keep the rest, including duplicates and null texts."""
    contamination_df = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_by_row_keys(docs, contamination_df.filter("n_hit = 0"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256 per row. Null text counts as empty."""
    ranks = read_ranks(tokenizer_path(BYTE_BPE_FILE))
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the Parquet output of the previous one."""
    run_stage = stored_result(lambda docs, stage: stage(spark, docs, sf_dir))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
