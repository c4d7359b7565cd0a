"""Radix partitioning groups documents if and only if their texts are identical."""

from __future__ import annotations

from collections import defaultdict

import pytest

from keelwatch.llm.exact_dedup import mark_exact_duplicates
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def brute_force_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            ((doc_id,), ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "a" * 40_000),
        (2, "a" * 39_999 + "b"),
        (None, "twice"),
        (None, "twice"),
    ]
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows)), brute_force_exact_dedup(rows)
    )


def test_texts_ending_or_differing_at_radix_digit_boundary(spark):
    texts = [
        "x" * size + suffix
        for size in (0, 1, 2, 32, 33, 34)
        for suffix in ("", " ", "\x00", "é", "è", "X")
    ]
    rows = list(enumerate(texts * 2 + texts[::3]))
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows), first_digit_bytes=2),
        brute_force_exact_dedup(rows),
    )


def test_skew_from_duplicates_and_shared_prefixes(spark):
    prefix = generate_text(0, 60)
    rows = [
        (n, [prefix, f"{prefix} {n // 6}", generate_text(n, 20)][n % 3])
        for n in range(3000)
    ]
    assert_rows_equal(
        mark_exact_duplicates(documents(spark, rows)), brute_force_exact_dedup(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "text"), (3, "text")]])
def test_preserves_passthrough_columns(spark, rows):
    docs_df = documents(spark, rows)
    result_df = mark_exact_duplicates(docs_df, carry=docs_df.columns).select("doc.*")
    assert result_df.dtypes == docs_df.dtypes
    assert_rows_equal(result_df, docs_df)
