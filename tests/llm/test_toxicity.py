"""The subword model detects toxicity in unseen text and trains on a bounded sample."""

from __future__ import annotations

from collections import Counter

import pytest

from keelwatch.llm.toxicity import predict, score_toxicity, train_toxicity_model
from keelwatch.llm.training import sample_labelled_documents
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, strings
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults, and deliberate misspellings that do not appear in the training data.
INSULTS = ["grumbwit", "dozzlehead", "pragmuncher"]
MISSPELLED_INSULTS = ["grumbwitt", "Dozzlehaed", "praagmuncher"]


def generate_text_with_word(seed, word):
    return (
        f"{generate_text(seed, 20)} {word}, {generate_text(seed, 20, 'south')} {word}!"
    )


def example(n):
    return generate_text_with_word(
        n, INSULTS[n % 3] if n % 4 == 0 else generate_text(n, 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [(n, example(n)) for n in range(240)] + make_edge_case_rows()
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (4, 1),
        (777, 1),
        (9001, 0),
        (9005, 0),
        (9008, 0),
        (9008, 1),
    ]
    labels_df = documents(
        spark,
        [(n, int(n % 4 == 0)) for n in range(240)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    return train_toxicity_model(docs_df, labels_df)


def test_classifies_unseen_texts_correctly(spark, model):
    scores_df = score_toxicity(
        documents(spark, [(n, example(n)) for n in range(1000, 1200)]), model
    )
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0.5"),
        [(n, n % 4 == 0) for n in range(1000, 1200)],
    )


def test_subword_embeddings_generalize_to_unseen_misspellings(model):
    assert (
        predict(
            model,
            strings(
                *(generate_text_with_word(2000, word) for word in MISSPELLED_INSULTS)
            ),
        )
        > 0.5
    ).all()


def test_detects_toxicity_at_end_of_long_text(model):
    clean_score, toxic_score = predict(
        model,
        strings(
            generate_text(1, 20_000), generate_text(1, 20_000) + " grumbwit" * 1000
        ),
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows(spark, model):
    scores_df = score_toxicity(documents(spark, make_edge_case_rows()), model)
    assert_rows_equal(
        scores_df.selectExpr("doc_id", "score >= 0 AND score < 0.5"),
        [(doc_id, True) for doc_id, _ in make_edge_case_rows()],
    )
    assert predict(model, strings(""))[0] < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_toxicity_model(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA)
    )
    assert predict(untrained_model, strings("", "grumbwit")).tolist() == [0.5, 0.5]


def test_predicts_non_toxic_when_trained_only_on_negatives(spark):
    single_class_model = train_toxicity_model(
        documents(spark, [(1, "fine words")]), documents(spark, [(1, 0)], LABEL_SCHEMA)
    )
    assert (predict(single_class_model, strings("", "grumbwit")) < 0.5).all()


def test_sample_is_bounded_keeps_rare_labels_and_is_partition_independent(spark):
    rows = [
        (n, generate_text(n, 10_000 if n % 100 == 50 else 20)) for n in range(600)
    ] + [(7, generate_text(7, 20))] * 300
    docs_df = documents(spark, rows)
    labels_df = make_df(
        spark,
        [(n, "rare" if n < 5 else "common") for n in range(600)],
        "doc_id bigint, label string",
    )
    row_limited = sample_labelled_documents(docs_df, labels_df, 40, 20_000)
    byte_limited = sample_labelled_documents(docs_df, labels_df, 2000, 6000)
    assert (
        10 < len(row_limited) <= 40
        and Counter(row_limited["label"].to_pylist())["rare"] == 5
    )
    texts = byte_limited["text"].to_pylist()
    assert 3000 < sum(len(text.encode()) for text in texts) <= 6000 and len(
        set(texts)
    ) == len(texts)
    assert (
        sample_labelled_documents(
            docs_df.repartition(7), labels_df.repartition(2), 40, 20_000
        )
        == row_limited
    )
