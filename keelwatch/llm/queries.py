"""Queries that run each text operator with its production settings on the tables in a data directory.

Results contain digests instead of long texts. Where an equivalent DuckDB SQL query exists, it follows the function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from keelwatch.llm.boilerplate import BOILERPLATE_RATIO, MIN_PAGES, strip_boilerplate
from keelwatch.llm.byte_bpe import decode, encode, read_ranks
from keelwatch.llm.corpus import (
    doc_id,
    read_corpus_table,
    tokenizer_path,
    text_or_empty,
)
from keelwatch.llm.decontamination import find_contamination
from keelwatch.llm.exact_dedup import mark_exact_duplicates
from keelwatch.llm.language_id import identify_languages, train_language_model
from keelwatch.llm.near_dedup import near_duplicate_classes
from keelwatch.llm.recompression import remove_repeated_passages
from keelwatch.llm.suffix_dedup import remove_repeated_bytes
from keelwatch.llm.token_counts import count_tokens
from keelwatch.llm.toxicity import score_toxicity, train_toxicity_model

CONTEXT_TOKENS = 2048
WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of the matching benchmark item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_ASCII_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_ASCII_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ASCII_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS quote
    FROM items WHERE width > 0),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS quote
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word_no
          FROM doc_windows JOIN item_windows USING (quote))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    docs = _read_documents(spark, data_dir).select(
        doc_id(), "text", sha2(text_or_empty(), 256).alias("text_sha256")
    )
    marked_docs = mark_exact_duplicates(docs, carry=["doc_id", "text_sha256"])
    return marked_docs.select(
        "doc.doc_id", "keep_id", "group_size", "kept", "doc.text_sha256"
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove site-level boilerplate lines from each document, using ``source`` as the host."""
    return strip_boilerplate(_read_documents(spark, data_dir), host="source")


BOILERPLATE_REMOVAL_SQL = f"""
WITH pages AS (
    SELECT doc_id, source AS host, string_split(nullif(text, ''), chr(10)) AS lines,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pages)),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, bare) AS line_pages,
           host IS NOT NULL AND bare <> '' AND line_pages >= {MIN_PAGES}
               AND line_pages / host_pages > {BOILERPLATE_RATIO}::DOUBLE AS removed
    FROM lines)
SELECT doc_id, pages.host, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
FROM pages LEFT JOIN judged USING (doc_id) GROUP BY ALL
"""


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and summarize the remaining text."""
    deduplicated_docs = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH docs AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS word_no, len(words) AS n_words FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM words),
repeats AS (
    SELECT *, word_no + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY word_no ROWS 49 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), col("lang").alias("lang_pred"), "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted_label = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted_label
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the class representative."""
    return near_duplicate_classes(_read_documents(spark, data_dir)).drop("row_key")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to byte-level BPE token ids and decode it back to text."""
    ranks = read_ranks(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return decode(encode(_read_documents(spark, data_dir), ranks), ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document and summarize the remaining text."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
