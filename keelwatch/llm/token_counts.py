"""Count tokens without materializing them by compiling the tokenizer into a finite-state transducer."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer, normalizers

from keelwatch.llm.arrays import sizes_to_offsets, slice_text_batches
from keelwatch.llm.bpe_automaton import WORD_START, BpeAutomaton, State
from keelwatch.llm.corpus import doc_id, unicode_text, text_or_empty
from keelwatch.llm.transducer import Transducer, running_counts

CHUNK_CHARS = 128
MAX_TRANSITIONS = 1_200_000

_SLICE_BYTES = 1 << 21

# The transducer's pre-tokenization rule: these contractions, letters, a single digit, or punctuation and symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(
    [*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# A byte-level vocabulary never encodes a byte as a space, so a space is safe to use as the end-of-word marker.
_WORD_END = " "

# The pre-tokenizer state (a character class, or the text of a partial contraction) and the BPE merge state.
_TokenizerState = tuple[str, State]
_BETWEEN_WORDS: _TokenizerState = ("space", WORD_START)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, matching the ``tokenizers`` library's counts.

    Raises ``ValueError`` unless the file describes a lowercasing byte-level BPE with an end-of-word suffix.
    No BOS or EOS token is added, and each special token in a text counts as one token.

    Texts are split into chunks that the transducer processes in parallel, regardless of text or word length,
    and a prefix scan composes the chunks' state maps. No shuffle is required.

    Null text is treated as empty and has no tokens. Rows are counted independently, regardless of ``doc_id``.
    """
    rules = TokenizerRules(tokenizer_file)
    # A worker process loads a broadcast only once, so its later tasks reuse the transducer cached there.
    transducer_cache = docs.sparkSession.sparkContext.broadcast({})

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            if (
                not transducer_cache.value
                or transducer_cache.value["machine"].n_transitions > MAX_TRANSITIONS
            ):
                transducer_cache.value["machine"] = rules.transducer()
            counts = rules.count(
                transducer_cache.value["machine"], batch["text"].to_pylist()
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    texts = docs.select(
        doc_id(),
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        unicode_text(),
    )
    return texts.mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class TokenizerRules:
    """Lowercasing, pre-tokenization and BPE merging combined into one transition function over characters.

    Each character's lowercase form, class and bytes come from the tokenizer's own components, so they
    follow the tokenizer's Unicode version.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(config_json)
        if not _is_supported(config):
            raise ValueError(
                f"{tokenizer_file} is not a lower-casing byte-level BPE with word ends"
            )
        suffix = config["model"]["end_of_word_suffix"]

        def replace_suffix(token: str) -> str:
            return (
                token.removesuffix(suffix) + _WORD_END
                if token.endswith(suffix)
                else token
            )

        alphabet = [
            replace_suffix(token)
            for token in config["model"]["vocab"]
            if len(token.removesuffix(suffix)) == 1
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = BpeAutomaton(
            alphabet, [(left, replace_suffix(right)) for left, right in pairs]
        )

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._characters: dict[int, list[tuple[str, str]]] = {}

    def transducer(self) -> Transducer:
        """Create a transducer that emits the number of tokens completed by each character."""
        return Transducer(_BETWEEN_WORDS, self._step)

    def count(self, transducer: Transducer, texts: list[str]) -> np.ndarray:
        """Count the tokens in each text. The last chunk is padded with spaces, which also terminates the last word."""
        padded_texts, special_counts = [], []
        for text in texts:
            text, n_matches = self._specials.subn(" ", text)
            if not unicodedata.is_normalized("NFC", text):
                text = normalizers.NFC().normalize_str(text)
            padded_texts.append(text + " " * (CHUNK_CHARS - len(text) % CHUNK_CHARS))
            special_counts.append(n_matches)
        chunks = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le"), dtype="<i4"
        ).reshape(-1, CHUNK_CHARS)
        last_chunk_idx = (
            sizes_to_offsets([len(text) // CHUNK_CHARS for text in padded_texts])[1:]
            - 1
        )
        return (
            np.diff(running_counts(transducer, chunks)[last_chunk_idx], prepend=0)
            + special_counts
        )

    def _step(
        self, state: _TokenizerState, code_point: int
    ) -> tuple[_TokenizerState, int]:
        if code_point not in self._characters:
            self._characters[code_point] = list(
                map(self._describe, self._normalizer.normalize_str(chr(code_point)))
            )
        return self._read_all(state, self._characters[code_point])

    def _describe(self, char: str) -> tuple[str, str]:
        """Return a character's class and its byte-level encoding in the vocabulary."""
        split = self._splitter.pre_tokenize_str
        if not split(char):
            return "space", ""
        char_class = (
            "letter"
            if len(split("a" + char)) == 1
            else "sign" if len(split("!" + char)) == 1 else "digit"
        )
        return char_class, split(char)[0][0]

    def _read_all(
        self, state: _TokenizerState, chars: list[tuple[str, str]], total: int = 0
    ) -> tuple[_TokenizerState, int]:
        for char_class, symbols in chars:
            state, count = self._read(state, char_class, symbols)
            total += count
        return state, total

    def _read(
        self, state: _TokenizerState, char_class: str, symbols: str
    ) -> tuple[_TokenizerState, int]:
        split_state, bpe_state = state
        if split_state.startswith("'"):
            if split_state + symbols in _CONTRACTIONS:
                return self._extend("contraction", WORD_START, split_state + symbols)
            if symbols and any(
                contraction.startswith(split_state + symbols)
                for contraction in _CONTRACTIONS
            ):
                return (split_state + symbols, WORD_START), 0
            state, count = self._extend("sign", WORD_START, "'")
            return self._read_all(
                state,
                [
                    *(("letter", char) for char in split_state[1:]),
                    (char_class, symbols),
                ],
                count,
            )
        if char_class == split_state and char_class != "digit":
            return self._extend(char_class, bpe_state, symbols)
        n_flushed = (
            0 if bpe_state == WORD_START else self._merges.read(bpe_state, _WORD_END)[1]
        )
        if symbols == "'":
            return ("'", WORD_START), n_flushed
        return self._extend(char_class, WORD_START, symbols, n_flushed)

    def _extend(
        self, char_class: str, bpe_state: State, symbols: str, total: int = 0
    ) -> tuple[_TokenizerState, int]:
        for symbol in symbols:
            bpe_state, count = self._merges.read(bpe_state, symbol)
            total += count
        return (char_class, bpe_state), total


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["normalizer"] or {}).get("normalizers", []) + (
        config["pre_tokenizer"] or {}
    ).get("pretokenizers", [])
    return (
        steps == _SUPPORTED_STEPS
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
