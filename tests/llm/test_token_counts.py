"""Token counts from the compiled transducer match the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from keelwatch.llm.bpe_automaton import WORD_START, BpeAutomaton
from keelwatch.llm.corpus import tokenizer_path
from keelwatch.llm.queries import WORD_BPE_FILE
from keelwatch.llm.token_counts import TokenizerRules, count_tokens
from keelwatch.llm.transducer import Transducer, running_counts
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan

FRAGMENTS = [
    *[
        "'",
        "'s",
        "'RE",
        "'r",
        "'l",
        "'ll",
        "'v",
        "e",
        "l",
        "!",
        "7",
        "²",
        " ",
        "\n",
        "\x1c",
        "\x85",
        "\u00a0",
    ],
    *["İ", "Σ", "ß", "\u0301", "\u0338", "\u212b", "한", "\u1161", "中", "🙂"],
    *["<|endoftext|>", "<|ENDOFTEXT|>", "</w>"],
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def compiled_counts():
    rules = TokenizerRules(tokenizer_path(WORD_BPE_FILE))
    transducer = rules.transducer()
    return lambda texts: rules.count(transducer, texts).tolist()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_counts_match_library_for_arbitrary_text(compiled_counts, library_count, texts):
    assert compiled_counts(texts) == list(map(library_count, texts))


def test_words_that_span_many_chunks(compiled_counts, library_count):
    rng = random.Random(1)
    texts = [
        "x" * offset + pattern * 1500
        for offset in range(3)
        for pattern in ("a", "ha", "!", "..", "é", "the", "🙂")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("ab", "etaoin", "!?.", "中文字")
    ]
    assert compiled_counts(texts) == list(map(library_count, texts))


def test_state_maps_compose_for_non_synchronizing_transducer():
    chunks = np.random.default_rng(0).integers(0, 5, size=(45, 32))
    transducer = Transducer(
        0, lambda state, symbol: ((state + symbol) % 7, (state + symbol) // 7)
    )
    assert (
        running_counts(transducer, chunks).tolist()
        == (np.cumsum(chunks.sum(axis=1)) // 7).tolist()
    )


def test_unreachable_token_is_not_counted():
    automaton = BpeAutomaton("abc.", [("a", "b"), ("b", "c"), ("a", "bc")])
    state, total = WORD_START, 0
    for symbol in "abc.":
        state, count = automaton.read(state, symbol)
        total += count
    assert total == len(["ab", "c", "."])


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, library_count):
    rows = make_edge_case_rows()
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(WORD_BPE_FILE))
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), library_count(text))
            for doc_id, text in rows
        ],
    )
    assert "hashpartitioning" not in get_physical_plan(counts_df)


def test_handles_empty_table_and_invalid_utf8(spark, library_count):
    # The 0xFF byte is intentional: it is not valid UTF-8.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF")).cast("string").alias("text")
    )
    assert_rows_equal(
        count_tokens(invalid_df, tokenizer_path(WORD_BPE_FILE)),
        [(0, 2, library_count("a\ufffd"))],
    )
    assert count_tokens(documents(spark, []), tokenizer_path(WORD_BPE_FILE)).isEmpty()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        TokenizerRules(tokenizer_path("byte_bpe_50k.json"))
