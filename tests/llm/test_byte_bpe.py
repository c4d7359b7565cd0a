"""Byte-level BPE encoding matches tiktoken's token IDs, and decoding restores the original text."""

from __future__ import annotations

import random
import re

import pytest
import tiktoken

from keelwatch.llm.byte_bpe import (
    MAX_FOLD_WORD_BYTES,
    SPLIT_PATTERN,
    decode,
    encode,
    read_ranks,
)
from keelwatch.llm.corpus import tokenizer_path
from keelwatch.llm.queries import BYTE_BPE_FILE
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan

FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "'",
        "'s",
        "'ll",
        "'S",
        "re",
    ],
    *[
        "the",
        "aaa",
        "Ünï",
        "жук",
        "中文",
        "あ",
        "—",
        "🙂",
        "12",
        "½",
        "!!",
        "\u0301",
        "\x00",
        "<|endoftext|>",
    ],
]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    ("rank_file", "sample_rows"),
    [(BYTE_BPE_FILE, 10**9), ("byte_bpe_multi_50k.tiktoken", 9000)],
)
def test_round_trips_edge_cases_and_random_texts(spark, rank_file, sample_rows):
    ranks = read_ranks(tokenizer_path(rank_file))
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)]
    sizes = (MAX_FOLD_WORD_BYTES, MAX_FOLD_WORD_BYTES + 1, 3000)
    texts += [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("=", "ab", "etaoin", " ")
        for size in sizes
    ]
    texts += [token.decode(errors="ignore") for token in ranks]
    rows = [*enumerate(texts, 10_000), *make_edge_case_rows()]

    encoded_df = encode(
        documents(spark, rows), ranks, block_bytes=50_000, sample_rows=sample_rows
    )
    reference_encode = make_tiktoken_encoder(ranks)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(decode(encoded_df, ranks), expected)
    plan = get_physical_plan(decode(encoded_df, ranks))
    assert "hashpartitioning" not in plan and len(plan) < 50_000
    assert not re.search(
        r"subquery#\d+, \[id=#\d+\] AS", plan
    ), "a table is copied into every row"


def test_handles_empty_input_and_invalid_token_ids(spark):
    ranks = {bytes([value]): value for value in range(256)}
    assert encode(documents(spark, []), ranks).isEmpty()
    assert_rows_equal(encode(documents(spark, [(1, None)]), ranks), [(1, [])])
    ids_df = spark.sql(
        "SELECT explode(array(array(97, -1, 999, NULL, 255), NULL)) AS ids, 'old' AS decoded"
    )
    assert_rows_equal(decode(ids_df, ranks).select("decoded"), [(b"a\xff",), (None,)])


def test_rejects_rank_file_with_missing_bytes(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(str(tmp_path / "short.tiktoken"))
