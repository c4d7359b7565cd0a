"""Validate the built-in queries on sample tables against reference SQL, reference libraries or held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from keelwatch.llm import queries
from keelwatch.llm.byte_bpe import read_ranks
from keelwatch.llm.corpus import tokenizer_path
from tests.llm.corpora import positions_to_spans
from tests.llm.test_byte_bpe import make_tiktoken_encoder
from tests.llm.test_near_dedup import brute_force_near_dedup as classes_of_all_pairs
from tests.support import assert_rows_equal, to_records

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.BENCHMARK_CONTAMINATION_SQL,
    queries.exact_duplicates: queries.EXACT_DUPLICATES_SQL,
    queries.boilerplate_removal: queries.BOILERPLATE_REMOVAL_SQL,
    queries.repeated_passage_removal: queries.REPEATED_PASSAGE_REMOVAL_SQL,
}


def column_by_id(data_dir, table, column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(sorted(zip(columns["doc_id"], columns[column], strict=True)))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, small_sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.from_arrow(
                pq.read_table(f"{small_sample_dir}/{table}.parquet")
            ).create(table)
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    result_df = query(spark, small_sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def test_token_counts(spark, small_sample_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_BPE_FILE))
    expected = []
    for doc_id, text in column_by_id(small_sample_dir, "documents", "text").items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
    assert_rows_equal(queries.token_counts(spark, small_sample_dir), expected)


def test_bpe_round_trip(spark, small_sample_dir):
    encode = make_tiktoken_encoder(read_ranks(tokenizer_path(queries.BYTE_BPE_FILE)))
    expected = []
    for doc_id, text in column_by_id(small_sample_dir, "documents", "text").items():
        ids = encode(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_sample_dir), expected)


def test_repeated_byte_removal(spark, small_sample_dir):
    seen, expected = set(), []
    for doc_id, text in column_by_id(small_sample_dir, "documents", "text").items():
        data = text.encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        deduped = bytes(value for i, value in enumerate(data) if i not in removed)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed),
                len(positions_to_spans(removed)),
                sha256(deduped).hexdigest(),
            )
        )
        seen.update(windows)
    assert_rows_equal(queries.repeated_byte_removal(spark, small_sample_dir), expected)


def test_near_duplicates(spark, small_sample_dir):
    rows = list(column_by_id(small_sample_dir, "documents", "text").items())
    assert_rows_equal(
        queries.near_duplicates(spark, small_sample_dir), classes_of_all_pairs(rows)
    )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels = column_by_id(sample_dir, "documents", "lang")
    rows = to_records(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    labels = column_by_id(large_sample_dir, "labels", "toxic")
    rows = to_records(queries.toxicity_scores(spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    }
    flagged_ids = {n for n in predictions if predictions[n]}
    toxic_ids = {n for n in predictions if labels[n]}
    assert len(flagged_ids & toxic_ids) > 0.9 * max(len(flagged_ids), len(toxic_ids))
