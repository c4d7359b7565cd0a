"""Winnowing finds the same contaminated n-grams as a brute-force search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np

from keelwatch.llm import decontamination
from keelwatch.llm.decontamination import find_contamination, winnow
from keelwatch.llm.text import Words
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    positions_to_spans,
    strings,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        width = min(len(words), window)
        for start in range(len(words) - width + 1 if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), positions_to_spans(
            matched_positions
        ), sorted(matched_item_ids)


def assert_matches_brute_force(spark, rows, items, window=10):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), window
    )
    assert_rows_equal(
        result_df.drop("row_key"), brute_force_contamination(rows, items, window)
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [
        (1, "So: TWO, three-four five six\nseven eight nine ten (eleven) twelve"),
        (2, item[8:]),
    ]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, [(7, item)], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        result_df.drop("row_key"), [(1, 12, 10, [(1, 11)], [7]), (2, 9, 0, [], [])]
    )


def test_edge_case_documents_and_benchmark_items(spark):
    passage = generate_text(-1, 70)
    items = [
        (1, passage),
        (1, passage),
        (2, passage[40:200]),
        (3, None),
        (4, "?!"),
        (5, "la"),
        (6, "la " * 30),
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_rows(),
        [*items, (None, "34 46"), (8, "a" * 40_000), (9, "Byte 🙂 AND")],
    )


def test_hash_ties_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_SIEVE_LIMBS", 1)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(4, 20)]
    assert_matches_brute_force(spark, rows, items, window=9)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])


def test_fingerprints_are_sparse_and_cover_every_window():
    words = Words.of(strings(generate_text(0, 3000)))
    _, positions, _ = winnow(words, words.hashes(), 10)
    assert np.diff([-1, *positions, 2996]).max() <= 6
    assert len(positions) < 1000
