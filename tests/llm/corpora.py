"""Small test corpora. All words, sites and insults in them are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": ["sk", "ja", "ør", "va", "ng", "el", "hv", "ik", "ut", "fo"],
    "south": ["ci", "ón", "ma", "ra", "lo", "be", "qu", "es", "ña", "ti"],
    "east": ["жи", "ло", "ст", "ва", "ни", "ко", "ру", "ем", "да", "чь"],
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "row_no",
    "doc",
    "group",
    "kept",
    "score",
    "spans",
    "size",
    "host",
    "ids",
    "label",
    "a.b",
)

Row = tuple[int | None, str | None]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Generate text in a synthetic language. Texts from different seeds share no long word sequences."""
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, empty and very long texts, and duplicate rows and IDs, using IDs no other test row has."""
    passage = generate_text(-1, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "12 + 34 = 46 … ¿?"),
        (9005, generate_text(-2, 30_000)),
        (9006, "a" * 40_000),
        (9007, "la " * 5_000),
        (9008, passage),
        (9008, passage),
        (9009, f"{passage} {generate_text(-3, 70)}"),
        (9009, generate_text(-4, 70)),
        (None, passage),
        (None, None),
        (-(2**63), "Nul\x00byte, 🙂 and e\u0301"),
        (2**63 - 1, "Nul\x00byte, 🙂 and e\u0301"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names conflict with those the operators use."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def strings(*texts: str) -> pa.Array:
    """Return the texts as an Arrow string array."""
    return pa.array(texts, pa.string())


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
            strict=True,
        )
    )
