"""Each stage of the corpus pipeline filters out exactly the expected rows."""

from __future__ import annotations

from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

CORPUS_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_QUESTION = generate_text(500, 14, "south")

CLEAN_ROWS = [
    (n, generate_text(n, 120, language), language)
    for n, language in enumerate(["north", "south"] * 10, 10)
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(1, "404 … 500", "north"), (2, None, None)],
    "exact_dedup": [(3, *CLEAN_ROWS[0][1:]), CLEAN_ROWS[1]],
    "near_dedup": [(100, replace_random_words(CLEAN_ROWS[2][1], 0, 1), None)],
    "decontamination": [
        (101, f"{generate_text(101, 50, 'south')} {BENCHMARK_QUESTION}", "south")
    ],
}
ALL_ROWS = CLEAN_ROWS + [row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows]

# Document IDs that each stage drops when run in isolation on all edge-case rows.
DROPPED_EDGE_CASE_IDS_BY_STAGE = {
    "language_id": [9001, 9002, 9003, 9004, None],
    "exact_dedup": [9001, 9008, None, None, -(2**63)],
    "near_dedup": [9002, 9008, None, None, 2**63 - 1],
    "decontamination": [9007],
    "bpe_encoding": [],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ALL_ROWS, CORPUS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = documents(
        spark, [(1, BENCHMARK_QUESTION), (2, "la la la")], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_encodes_only_clean_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir).selectExpr(
        "doc_id", "n_tokens = size(ids)", "decoded_sha256"
    )
    assert_rows_equal(
        encoded_df,
        [
            (doc_id, True, sha256(text.encode()).hexdigest())
            for doc_id, text, _ in CLEAN_ROWS
        ],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_drops_expected_edge_case_rows(spark, data_dir, name, stage):
    docs_df = documents(
        spark, [(*row, "north") for row in make_edge_case_rows()], CORPUS_SCHEMA
    )
    result_df = stage(spark, docs_df, data_dir)
    expected_ids = [doc_id for doc_id, _ in make_edge_case_rows()]
    for doc_id in DROPPED_EDGE_CASE_IDS_BY_STAGE[name]:
        expected_ids.remove(doc_id)
    assert_rows_equal(result_df.select("doc_id"), zip(expected_ids))
    assert name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, data_dir
):
    docs_df = documents(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)], CORPUS_SCHEMA
    )
    assert_rows_equal(
        corpus_pipeline.keep_identified_languages(spark, docs_df, data_dir).select(
            "doc_id"
        ),
        [(1,)],
    )


def test_empty_tables(spark, tmp_path):
    documents(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
