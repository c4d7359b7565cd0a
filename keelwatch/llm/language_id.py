"""Word-level language identification with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, struct

from keelwatch.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    ranges,
    find_runs,
    to_struct_array,
    slice_text_batches,
)
from keelwatch.llm.corpus import doc_id, unicode_text
from keelwatch.llm.crf import LinearChainCrf
from keelwatch.llm.subwords import WordCharacters, build_vocabulary
from keelwatch.llm.text import Bytes, Words, byte_class
from keelwatch.llm.training import sample_labelled_documents

UNDETERMINED = "und"
TRAINING_ROWS = 20_000
TRAINING_BYTES = 4 << 20

_WORD_BYTES = byte_class(rb"[A-Za-z\x80-\xFF]")
_SLICE_BYTES = 1 << 21

_FEATURE_BITS = 18
_NGRAM_CHARS, _AFFIX_CHARS = 3, 4
_LEXICON_MIN_COUNT = 3

_STEPS = 120
_STEP_WORDS = 4096
_LEARNING_RATE = 0.2
# Synthetic code-switched training sequences resample the language every _MEAN_RUN_WORDS words on average.
_MEAN_RUN_WORDS, _SEQUENCE_WORDS = 12, 64

_RESULT_TYPE = "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, stop: int>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language feature and transition weights. Hashed features come first, followed by lexicon words."""

    languages: list[str]
    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame, max_rows: int = TRAINING_ROWS, max_bytes: int = TRAINING_BYTES
) -> LanguageModel:
    """Fit a model on a sample of at most ``max_rows`` documents and ``max_bytes`` of text, labelled by ``lang``.

    Labels are per document, so runs of words are spliced into code-switched sequences with word-level
    labels. Rows without a ``doc_id``, a ``lang`` or any letters are ignored. If no usable rows remain, the
    model has no languages and labels every text as undetermined.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    words, vocab, word_ids = _extract_words_with_letters(sample["text"])
    word_labels = (
        sample["label"].take(sizes_to_group_ids(words.sizes)).dictionary_encode()
    )
    n_languages = len(word_labels.dictionary)

    lexicon = vocab.filter(
        np.bincount(word_ids, minlength=len(vocab)) >= _LEXICON_MIN_COUNT
    )
    weights = np.zeros(
        ((1 << _FEATURE_BITS) + len(lexicon), n_languages), dtype=np.float32
    )
    model = LanguageModel(
        word_labels.dictionary.to_pylist(),
        lexicon,
        weights,
        np.zeros((n_languages, n_languages)),
    )
    if n_languages > 1:
        _fit(model, vocab, word_ids, word_labels.indices.to_numpy())
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`language_of_text` for each row."""
    return docs.select(doc_id(), language_of_text(model).alias("language")).select(
        "doc_id", "language.*"
    )


def language_of_text(model: LanguageModel) -> Column:
    """Return a struct column with the overall ``lang`` of ``text``, its ``score`` and per-language byte ``spans``.

    The forward-backward algorithm computes each word's language probabilities. The score is the expected
    fraction of words in ``lang``, weighted by word length. Ties go to the language listed first in the model.
    No shuffle is required.

    Text that is null or has no letters is labelled ``und``, with score 0 and no spans. Each prediction
    depends only on that row's text.
    """
    slice_bytes = _SLICE_BYTES * 4 // max(len(model.languages), 4)

    @arrow_udf(_RESULT_TYPE)
    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_text_batches([pa.record_batch({"text": texts})], slice_bytes)
            yield pa.concat_arrays(
                [_predict_languages(model, chunk["text"]) for chunk in chunks]
            )

    if not model.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_TYPE)
    return predict_batches(unicode_text())


class _Features:
    """Word features: short character n-grams at every position, plus longer affixes and a lexicon entry per word."""

    def __init__(self, words: pa.Array, lexicon: pa.Array) -> None:
        self._spellings = word_chars = WordCharacters(words)
        ngrams = list(word_chars.ngrams(range(1, _AFFIX_CHARS + 2), _FEATURE_BITS))
        self._of_positions = ngrams[:_NGRAM_CHARS]
        self._of_words = [
            pc.add(pc.index_in(words, lexicon), 1 << _FEATURE_BITS)
            .fill_null(0)
            .to_numpy()
        ]
        starts = word_chars.offsets[:-1]
        stops = word_chars.offsets[1:]
        for length, buckets in enumerate(ngrams[_NGRAM_CHARS:], _NGRAM_CHARS + 1):
            self._of_words += [
                buckets[starts],
                buckets[np.maximum(stops - length, starts)],
            ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights into an array of shape ``(n_languages, n_words)``."""
        ngram_scores = self._spellings.per_word(
            sum(weights.take(features, axis=0) for features in self._of_positions)
        )
        return np.ascontiguousarray(
            sum(
                (weights.take(features, axis=0) for features in self._of_words),
                ngram_scores,
            ).T
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and feature ids, excluding id 0, which means no feature."""
        by_position = sizes_to_group_ids(self._spellings.sizes)
        by_word = np.arange(len(self._spellings.sizes))
        word_indices = np.concatenate(
            [by_position] * len(self._of_positions) + [by_word] * len(self._of_words)
        )
        feature_ids = np.concatenate(self._of_positions + self._of_words)
        return word_indices[feature_ids > 0], feature_ids[feature_ids > 0]


def _extract_words_with_letters(texts: pa.Array) -> tuple[Words, pa.Array, np.ndarray]:
    """Return the words containing a letter, the full vocabulary from :func:`build_vocabulary`, and their ids in it."""
    words = Words.of(texts, _WORD_BYTES)
    vocab, word_ids = build_vocabulary(words)
    has_letter = np.asarray(pc.match_substring_regex(vocab, r"\pL"))[word_ids]
    filtered_words = Words(
        words.data,
        sizes_to_offsets(has_letter)[words.offsets],
        words.starts[has_letter],
        words.ends[has_letter],
    )
    return filtered_words, vocab, word_ids[has_letter]


def _fit(
    model: LanguageModel, vocab: pa.Array, word_ids: np.ndarray, word_labels: np.ndarray
) -> None:
    """Maximize the conditional likelihood of spliced sequences with AdaGrad, updating ``model`` in place."""
    n_languages = len(model.languages)
    is_sequence_start = np.arange(_STEP_WORDS) % _SEQUENCE_WORDS == 0
    weight_sq_grads = np.ones_like(model.weights)
    transition_sq_grads = np.ones_like(model.transitions)
    for batch_indices in _generate_spliced_batches(
        word_labels, _STEPS * max(n_languages // 4, 1)
    ):
        features = _Features(vocab.take(word_ids[batch_indices]), model.lexicon)
        crf = LinearChainCrf(
            features.scores(model.weights), is_sequence_start, model.transitions
        )
        targets = np.eye(n_languages)[:, word_labels[batch_indices]]

        word_indices, feature_ids = features.pairs()
        encoded_features = pa.array(feature_ids).dictionary_encode()
        active_ids, inverse = (
            encoded_features.dictionary.to_numpy(),
            encoded_features.indices.to_numpy(),
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse, errors[word_indices])
                for errors in targets - crf.marginals()
            ]
        )
        weight_sq_grads[active_ids] += gradient**2
        model.weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_ids])
        )

        gradient = (targets[:, :-1] * ~is_sequence_start[1:]) @ targets[
            :, 1:
        ].T - crf.transition_counts()
        transition_sq_grads += gradient**2
        model.transitions[:] += _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)


def _generate_spliced_batches(
    word_labels: np.ndarray, n_batches: int
) -> Iterator[np.ndarray]:
    """Yield batches of word indices built by concatenating randomly sampled single-language runs."""
    rng = np.random.default_rng(0)
    sorted_indices = np.argsort(word_labels, kind="stable")
    word_counts = np.bincount(word_labels)
    for _ in range(n_batches):
        _, run_lengths = find_runs(
            np.cumsum(rng.random(_STEP_WORDS) < 1 / _MEAN_RUN_WORDS)
        )
        language_ids = np.repeat(
            rng.integers(len(word_counts), size=len(run_lengths)), run_lengths
        )
        offsets = (
            ranges(rng.integers(1 << 40, size=len(run_lengths)), run_lengths)
            % word_counts[language_ids]
        )
        yield sorted_indices[sizes_to_offsets(word_counts)[language_ids] + offsets]


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words, vocab, word_ids = _extract_words_with_letters(texts)
    text_ids = sizes_to_group_ids(words.sizes)
    scores = (
        _Features(vocab, model.lexicon).scores(model.weights).take(word_ids, axis=1)
    )
    marginals = LinearChainCrf(
        scores, np.diff(text_ids, prepend=-1) > 0, model.transitions
    ).marginals()

    word_lengths = words.ends - words.starts
    expected_bytes = np.array(
        [np.bincount(text_ids, probs * word_lengths, len(texts)) for probs in marginals]
    )
    language_codes = pa.array([*model.languages, UNDETERMINED])

    labels = marginals.argmax(axis=0)
    run_starts, run_lengths = find_runs(text_ids, labels)
    text_offsets = Bytes.of(texts).offsets[text_ids[run_starts]]
    spans = to_struct_array(
        lang=language_codes.take(labels[run_starts]),
        start=(words.starts[run_starts] - text_offsets).astype(np.int32),
        stop=(words.ends[run_starts + run_lengths - 1] - text_offsets).astype(np.int32),
    )
    return to_struct_array(
        lang=language_codes.take(
            np.where(
                words.sizes > 0, expected_bytes.argmax(axis=0), len(model.languages)
            )
        ),
        score=np.round(
            expected_bytes.max(axis=0) / np.maximum(expected_bytes.sum(axis=0), 1), 6
        ),
        spans=to_list_array(
            spans, np.bincount(text_ids[run_starts], minlength=len(texts))
        ),
    )
