"""The conditional random field computes exact marginals and identifies the language of unseen text."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from keelwatch.llm.crf import LinearChainCrf
from keelwatch.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, to_records

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, language), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    invalid_rows = [
        (100, None, "void"),
        (101, "1 2 3", "void"),
        (102, "words", None),
        (None, "words", "void"),
    ]
    return train_language_model(
        documents(spark, rows + rows[:5] + invalid_rows, LABELLED_SCHEMA)
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        steps = [*pairwise(path[:4]), *pairwise(path[4:])]
        weight = np.exp(
            scores[path, range(6)].sum() + sum(transitions[step] for step in steps)
        )
        marginals[path, range(6)] += weight
        np.add.at(transition_counts, tuple(zip(*steps)), weight)
    crf = LinearChainCrf(scores, np.isin(range(6), [0, 4]), transitions)
    normalizer = marginals[:, 0].sum()
    assert np.allclose(crf.marginals(), marginals / normalizer)
    assert np.allclose(crf.transition_counts(), transition_counts / normalizer)


def test_evidence_propagates_across_chunks():
    scores = np.zeros((2, 1000))
    scores[0, 0] = 50
    crf = LinearChainCrf(
        scores, np.arange(1000) == 0, np.log([[0.999, 0.001], [0.001, 0.999]])
    )
    assert np.allclose(crf.marginals()[0], 0.5 + 0.5 * 0.998 ** np.arange(1000))


def test_identifies_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 30
    rows = [
        (n, generate_text(1000 + n, 3 + n, language).title())
        for n, language in enumerate(languages)
    ]
    assert sorted(model.languages) == sorted(SYLLABLES)
    assert_rows_equal(
        identify_languages(documents(spark, rows), model).select("doc_id", "lang"),
        enumerate(languages),
    )


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    parts = [
        ("south", generate_text(1, 12, "south")),
        ("north", generate_text(2, 200)),
        ("east", generate_text(3, 8, "east")),
    ]
    text = " — ".join(part for _, part in parts)
    (result,) = to_records(identify_languages(documents(spark, [(1, text)]), model))
    assert [
        (span["lang"], text.encode()[span["start"] : span["stop"]].decode())
        for span in result["spans"]
    ] == parts
    assert result["lang"] == "north" and 0.8 < result["score"] < 0.95
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_edge_case_rows(spark, model):
    rows = make_edge_case_rows()
    result_df = identify_languages(documents(spark, rows), model)
    checks_df = result_df.selectExpr(
        "doc_id",
        "lang = 'und'",
        "score = 0",
        "size(spans) = 0",
        "score BETWEEN 0 AND 1",
    )
    assert_rows_equal(
        checks_df,
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 3, True)
            for doc_id, text in rows
        ],
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "result"), [([], ("und", 0.0)), ([(1, "only", "one")], ("one", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, result):
    minimal_model = train_language_model(documents(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, None)]), minimal_model
    )
    assert_rows_equal(predictions_df.drop("spans"), [(1, *result), (2, "und", 0.0)])
