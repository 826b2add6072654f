"""Document quality classifier based on supervised subword embeddings.

A word vector is the sum of three learned vectors: the word embedding, the embedding of its bigram
with the previous word, and the mean of its character n-gram embeddings. All use feature hashing.
Word vectors are mean-pooled into a document vector and classified by a softmax layer (Joulin et
al., "Bag of tricks for efficient text classification", 2016). All bigrams of two identical words
share one embedding, so the model can learn the effect of repetition regardless of the word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from adweir.llm.arrays import GOLDEN_RATIO_64, mix64
from adweir.llm.rows import nest_columns, unnest_columns
from adweir.llm.subwords import NO_FEATURE, Subwords, hash_to_bucket, extract_subwords
from adweir.llm.text import Words, apply_text_udf
from adweir.llm.training import SampleLimits, collect_examples

QUALITY_THRESHOLD = 0.3

_NGRAM_LENGTHS = (2, 3, 4)
_BUCKET_BITS = 18


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier with one embedding per hash bucket and per-class weights and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text_column: str) -> Column:
        """Return the probability of label 1 for a text column.

        Mean pooling is linear, so embeddings are projected onto the class weights up front and
        only one scalar per bucket is sent to tasks.
        """
        margins = self.embeddings @ (self.weights[1] - self.weights[0])
        bias = float(self.biases[1] - self.biases[0])
        return apply_text_udf(
            partial(_predict_probabilities, margins=margins, bias=bias),
            text_column,
            "double",
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train the model on a sample of documents with ``label`` 0 or 1, bounded by ``limits``.

    With no examples, every score is 0.5. With a single class, that class is always predicted.
    """
    return fit_quality_model(
        *collect_examples(documents, labels, limits, id_column, text_column)
    )


def fit_quality_model(
    texts: list[bytes],
    labels: np.ndarray,
    dimensions: int = 8,
    updates: int = 20_000,
    learning_rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Fit the model with per-document SGD and a learning rate that decays linearly to zero."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, 1, (2, dimensions)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    features = [_compute_feature_weights(text) for text in texts]
    epochs = [
        rng.permutation(len(texts)) for _ in range(0, updates, len(texts) or updates)
    ]
    order = np.concatenate(epochs)
    for step, example_index in enumerate(order):
        buckets, feature_weights = features[example_index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = feature_weights @ vectors
        logits = weights @ doc_vector + biases
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        error *= learning_rate * (1 - step / len(order))
        embeddings[buckets] = vectors - np.outer(feature_weights, error @ weights)
        weights -= np.outer(error, doc_vector)
        biases -= error
    return QualityModel(embeddings, weights, biases)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label, which is 1 if ``score >= threshold``.

    Texts are not truncated. Null and blank texts map to the zero vector, so their score depends
    only on the biases. Rows are scored independently without a shuffle, so ids, duplicate rows and
    other columns do not affect the result. Output columns replace existing columns of the same
    name. Empty input returns an empty DataFrame.
    """
    score = col("score")
    scored_df = nest_columns(documents, score=model.score(text_column))
    return unnest_columns(
        scored_df, {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents for which ``score_quality`` predicts 1, with their original columns."""
    return documents.filter(model.score(text_column) >= threshold)


def _extract_features(texts: list[bytes]) -> tuple[Words, Subwords, np.ndarray]:
    words = Words(texts)
    bigrams = hash_to_bucket(
        mix64(words.hashes - np.roll(words.hashes, 1) + GOLDEN_RATIO_64), _BUCKET_BITS
    )
    bigrams[words.bounds[:-1][words.counts > 0]] = NO_FEATURE
    return words, extract_subwords(words, _NGRAM_LENGTHS, _BUCKET_BITS), bigrams


def _compute_feature_weights(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature buckets and the weight of each in its document vector."""
    _, subwords, bigrams = _extract_features([text])
    frequencies = np.bincount(subwords.numbers)
    ngrams, word_indices = subwords.grams()
    buckets, inverse_indices = np.unique(
        np.concatenate([subwords.word_buckets, ngrams, bigrams]), return_inverse=True
    )
    counts = [
        frequencies,
        (frequencies / subwords.gram_counts)[word_indices],
        bigrams != NO_FEATURE,
    ]
    feature_weights = np.bincount(inverse_indices, np.concatenate(counts)) / max(
        len(bigrams), 1
    )
    return buckets.astype(np.int32), feature_weights.astype(np.float32)


def _predict_probabilities(
    texts: list[bytes], margins: np.ndarray, bias: float
) -> pa.Array:
    words, subwords, bigrams = _extract_features(texts)
    word_margins = margins[subwords.word_buckets] + subwords.mean_over_grams(margins)
    totals = np.bincount(
        words.owners(), word_margins[subwords.numbers] + margins[bigrams], len(texts)
    )
    return pa.array(
        np.exp(-np.logaddexp(0, -totals / np.maximum(words.counts, 1) - bias))
    )
