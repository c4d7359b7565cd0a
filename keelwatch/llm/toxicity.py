"""Toxicity scores from averaged subword embeddings and a linear softmax (Joulin et al., "Bag of Tricks", 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keelwatch.llm.arrays import sizes_to_group_ids, find_runs, slice_text_batches
from keelwatch.llm.corpus import doc_id, unicode_text
from keelwatch.llm.subwords import WordCharacters, build_vocabulary
from keelwatch.llm.text import Words, byte_class
from keelwatch.llm.training import sample_labelled_documents

TRAINING_ROWS = 10_000
TRAINING_BYTES = 24 << 20

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SLICE_BYTES = 1 << 21
_TRAINING_SLICE_BYTES = 1 << 17

_SUBWORD_CHARS = range(3, 7)
_BUCKET_BITS = 22
_EMBEDDED_SUBWORDS, _DIMENSIONS = 2048, 16

_EPOCHS, _LEARNING_RATE = 200, 0.5
# Adam decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ToxicityModel:
    """Embeddings for the selected subword buckets (all others are zero) and a clean/toxic softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = TRAINING_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents and ``max_bytes`` of text, using the ``toxic`` column of ``labels``.

    A few abusive words barely affect the mean embedding of a long text, so embedding every subword would
    overfit to the remaining words. Only the subwords with the highest mutual information with the label are
    embedded, each with a learning rate proportional to its mutual information.

    Label rows with a null or no matching document are ignored. A document with both labels is used for both
    classes. With no training examples, every score is 0.5.
    """
    labels = labels.select("doc_id", (col("toxic").cast("int") != 0).alias("label"))
    return fit(sample_labelled_documents(docs, labels, max_rows, max_bytes))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic, without a shuffle.

    Words are represented as bags of character n-grams, so a misspelling shares embeddings with the original word.
    Texts that are null or contain no words are scored from the bias alone. Rows are scored independently.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": predict(model, batch["text"])}
            )

    return docs.select(doc_id(), unicode_text()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Score a batch of texts. The output layer is linear, so it is applied to the embeddings before averaging."""
    margins = np.zeros(1 << _BUCKET_BITS, dtype=np.float32)
    margins[model.buckets] = model.embeddings @ (
        model.output[:, 1] - model.output[:, 0]
    )
    words = Words.of(texts, _WORD_BYTES)
    vocab, word_ids = build_vocabulary(words)
    word_chars = WordCharacters(vocab)
    rows = sizes_to_group_ids(words.sizes)

    total, count = 0.0, 0
    for buckets in word_chars.ngrams(_SUBWORD_CHARS, _BUCKET_BITS):
        total, count = total + margins[buckets], count + (buckets > 0)
    total, count = (
        np.bincount(rows, word_chars.per_word(values)[word_ids], len(texts))
        for values in (total, count)
    )
    return _toxic_probability(
        total / np.maximum(count, 1) + model.bias[1] - model.bias[0]
    )


def fit(sample: pa.RecordBatch) -> ToxicityModel:
    """Jointly train the embeddings and softmax on ``text`` and ``label``, minimising cross-entropy with Adam."""
    labels = np.asarray(sample["label"], dtype=bool)
    buckets, mutual_info = _select_informative_subwords(sample)
    rows, subword_ids, term_freqs = _build_sparse_features(sample, buckets)

    output = np.random.default_rng(0).normal(size=(_DIMENSIONS, 2))
    model = ToxicityModel(
        buckets, np.zeros((len(buckets), _DIMENSIONS)), output, np.zeros(2)
    )
    optimizers = [
        _Adam(model.embeddings, mutual_info[:, None]),
        _Adam(model.output, 0.1),
        _Adam(model.bias, 0.1),
    ]
    for _ in range(_EPOCHS if len(labels) else 0):
        weight_diff = model.output[:, 1] - model.output[:, 0]
        margins = np.bincount(
            rows,
            term_freqs * (model.embeddings @ weight_diff)[subword_ids],
            len(labels),
        )
        errors = (
            _toxic_probability(margins + model.bias[1] - model.bias[0]) - labels
        ) / len(labels)
        logit_grads = np.outer(
            np.bincount(subword_ids, term_freqs * errors[rows], len(buckets)), [-1, 1]
        )
        gradients = (
            logit_grads @ model.output.T,
            model.embeddings.T @ logit_grads,
            errors.sum() * np.array([-1, 1]),
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.descend(gradient)
    return model


class _Adam:
    """Adam optimizer that updates a single parameter array in place."""

    def __init__(self, values: np.ndarray, lr_scale: np.ndarray | float) -> None:
        self._values = values
        self._rate = _LEARNING_RATE * lr_scale
        self._mean = np.zeros_like(values)
        self._square = np.zeros_like(values)

    def descend(self, gradient: np.ndarray) -> None:
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient**2 - self._square)
        self._values -= self._rate * self._mean / (np.sqrt(self._square) + 1e-12)


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the logit difference."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _iter_subword_bags(
    sample: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row index, bucket and relative frequency of each row's distinct subwords, one slice at a time."""
    row_offset = 0
    for batch in slice_text_batches([sample], _TRAINING_SLICE_BYTES):
        words = Words.of(batch["text"], _WORD_BYTES)
        vocab, word_ids = build_vocabulary(words)
        word_chars = WordCharacters(vocab.take(word_ids))
        rows = (
            np.repeat(sizes_to_group_ids(words.sizes), word_chars.sizes) << _BUCKET_BITS
        )
        ngrams = word_chars.ngrams(_SUBWORD_CHARS, _BUCKET_BITS)
        packed_keys = np.sort(
            np.concatenate([(rows | buckets)[buckets > 0] for buckets in ngrams])
        )
        run_starts, counts = find_runs(packed_keys)
        rows, bucket_ids = np.divmod(packed_keys[run_starts], 1 << _BUCKET_BITS)
        yield row_offset + rows, bucket_ids, counts / np.bincount(rows, counts)[rows]
        row_offset += len(batch)


def _select_informative_subwords(
    sample: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by mutual information between presence and label, with scores relative to the best."""
    labels = np.asarray(sample["label"], dtype=np.intp)
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), dtype=np.int32)
    for rows, bucket_ids, _ in _iter_subword_bags(sample):
        np.add.at(
            doc_freqs.reshape(-1),
            labels[rows] << _BUCKET_BITS | bucket_ids,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(doc_freqs.any(axis=0))
    class_counts = np.bincount(labels, minlength=2)[:, None]
    mutual_info = np.zeros(len(seen_buckets))
    for observed in (
        doc_freqs[:, seen_buckets],
        class_counts - doc_freqs[:, seen_buckets],
    ):
        expected = observed.sum(axis=0) * class_counts / max(len(labels), 1)
        mutual_info += (
            observed * np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
    top_indices = np.argsort(-mutual_info, kind="stable")[:_EMBEDDED_SUBWORDS]
    return seen_buckets[top_indices], mutual_info[top_indices] / mutual_info.max(
        initial=1
    )


def _build_sparse_features(
    sample: pa.RecordBatch, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collect :func:`_iter_subword_bags` for the embedded ``buckets`` only, mapping each to its embedding index."""
    bucket_to_index = np.full(1 << _BUCKET_BITS, -1, dtype=np.int32)
    bucket_to_index[buckets] = np.arange(len(buckets))
    parts = [(np.empty(0, dtype=np.intp),) * 3]
    for rows, bucket_ids, term_freqs in _iter_subword_bags(sample):
        is_embedded = bucket_to_index[bucket_ids] >= 0
        parts.append(
            (
                rows[is_embedded],
                bucket_to_index[bucket_ids[is_embedded]],
                term_freqs[is_embedded],
            )
        )
    return tuple(map(np.concatenate, zip(*parts, strict=True)))
