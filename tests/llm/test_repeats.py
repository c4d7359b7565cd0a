"""Word-level and byte-level substring deduplication match a brute-force n-gram index."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keelwatch.llm import repeats
from keelwatch.llm.recompression import (
    interior_anchors,
    generate_symbols,
    remove_repeated_passages,
)
from keelwatch.llm.suffix_dedup import minimizers, remove_repeated_bytes, sort_suffixes
from keelwatch.llm.text import Bytes, Words
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    positions_to_spans,
    strings,
)
from tests.support import assert_rows_equal

# Each mode is (dedup operator, function to split text into tokens, function to join the remaining tokens).
WORD_MODE = (
    remove_repeated_passages,
    lambda data: tuple(data.split()),
    lambda tokens: b" ".join(tokens).decode(),
)
BYTE_MODE = (remove_repeated_bytes, bytes, bytes)
parametrize_modes = pytest.mark.parametrize(
    "kind", [WORD_MODE, BYTE_MODE], ids=["words", "bytes"]
)


def assert_removes_repeats(spark, mode, rows, window=50, **options):
    deduplicate, tokenize, detokenize = mode
    tokenized_docs = [
        (doc_id, tokenize((text or "").encode())) for doc_id, text in rows
    ]
    ngram_index = defaultdict(set)
    for doc_id, tokens in tokenized_docs:
        for start in range(len(tokens) - window + 1):
            ngram_index[tokens[start : start + window]].add(doc_id)
    min_doc_ids = {
        ngram: min(ids - {None}, default=None) for ngram, ids in ngram_index.items()
    }

    expected = []
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - window + 1) if doc_id is not None else []
        removed = {
            i + n
            for i in starts
            if min_doc_ids[tokens[i : i + window]] < doc_id
            for n in range(window)
        }
        deduped = detokenize(
            [token for i, token in enumerate(tokens) if i not in removed]
        )
        expected.append(
            (doc_id, len(tokens), len(removed), positions_to_spans(removed), deduped)
        )
    assert_rows_equal(deduplicate(documents(spark, rows), window, **options), expected)


def test_removes_fifty_word_repeat_ignoring_whitespace_but_not_forty_nine(spark):
    words = generate_text(0, 50).split()
    rows = [
        (1, " ".join(words)),
        (2, "new\t" + " \n".join(words) + "  end"),
        (3, " ".join(words[1:])),
    ]
    expected = [
        (1, 50, 0, [], rows[0][1]),
        (2, 52, 50, [(1, 51)], "new end"),
        (3, 49, 0, [], rows[2][1]),
    ]
    assert_rows_equal(remove_repeated_passages(documents(spark, rows)), expected)


@parametrize_modes
def test_edge_case_rows_and_near_duplicates(spark, kind):
    base_text = generate_text(0, 400)
    rows = [(n, replace_random_words(base_text, n, n % 5)) for n in range(20)]
    rows += [
        (9500, "b" + "a" * 700),
        (9501, "do " + "la " * 700 + "ti"),
        (9502, generate_text(-2, 30_000)[999:99_999]),
    ]
    assert_removes_repeats(spark, kind, rows + make_edge_case_rows())


@parametrize_modes
def test_empty_table(spark, kind):
    assert_removes_repeats(spark, kind, [])


@parametrize_modes
def test_two_word_vocabulary_with_small_buckets(spark, kind):
    rng = random.Random(0)
    rows = [
        (rng.randrange(90), " ".join(rng.choices(["a", "é"], k=rng.randrange(50))))
        for _ in range(100)
    ]
    assert_removes_repeats(
        spark, kind, rows, window=11 if kind is WORD_MODE else 29, bucket_segments=8
    )


@parametrize_modes
def test_passage_shared_by_all_documents_does_not_skew_buckets(
    spark, kind, monkeypatch
):
    max_bucket_sizes = []
    original_compare = repeats._compare

    def compare_spy(segments, matcher):
        max_bucket_sizes.append(
            segments.groupBy("bucket").count().agg({"count": "max"}).first()[0]
        )
        return original_compare(segments, matcher)

    monkeypatch.setattr(repeats, "_compare", compare_spy)
    monkeypatch.setattr(repeats, "_BUCKET_GROWTH", 1)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(-1, 60)} {generate_text(n, 30, 'south')}",
        )
        for n in range(600)
    ]
    assert_removes_repeats(spark, kind, rows + rows[:1] * 300, bucket_segments=32)
    assert max(max_bucket_sizes) < 100


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.randoms(use_true_random=True),
    st.integers(1, 60),
    st.sampled_from(["a", "ab", "aaab", "abc", "abcdefgh"]),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(rng, window, alphabet):
    def generate_words(count):
        pieces = (
            rng.choices(alphabet, k=rng.randint(1, 4)) * rng.choice([1, 1, 2, 5])
            for _ in range(count)
        )
        return [word for piece in pieces for word in piece][:count]

    shared_words = generate_words(window)
    prefix_lengths = [rng.randrange(30) for _ in range(30)]
    texts = [
        generate_words(length) + shared_words + generate_words(rng.randrange(30))
        for length in prefix_lengths
    ]
    for tokens, compute_anchors in [
        (Words.of(strings(*map(" ".join, texts))), interior_anchors),
        (Bytes.of(strings(*map("".join, texts))), minimizers),
    ]:
        assert (
            len(
                set(
                    compute_anchors(tokens, window)[
                        tokens.offsets[:-1] + prefix_lengths
                    ]
                )
            )
            == 1
        )


def test_recompression_builds_long_symbols_that_many_windows_share():
    words = Words.of(strings(generate_text(0, 20_000)))
    assert (
        max(
            symbols.size.max(initial=0)
            for symbols in generate_symbols(words.hashes(), reach=26)
        )
        > 15
    )
    assert len(np.unique(interior_anchors(words, 50))) < 20_000 / 12


@settings(max_examples=60, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["a" * 19, "a", "b", "é", "\x00"]), min_size=60).map(
        "".join
    ),
    st.integers(1, 60),
)
def test_deep_shallow_sort_builds_suffix_array(text, depth):
    data = text.encode()
    suffixes = np.arange(len(data) - depth + 1)
    order, is_new_prefix = sort_suffixes(
        Bytes.of(strings(text)).data, suffixes, np.zeros_like(suffixes), depth
    )
    prefixes = [data[start : start + depth] for start in order]
    assert sorted(order) == list(suffixes) and prefixes == sorted(prefixes)
    assert is_new_prefix.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]
