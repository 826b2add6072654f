"""Scoring toxicity with a bidirectional gated recurrent network over overlapping windows.

Each word enters the network as a learned word vector, the mean of learned vectors of its character
n-grams, and the ``evidence`` that the examples give against that word and those n-grams. A document
scores as its worst window, so one abusive sentence in a long text is not averaged away. Only as far
as the examples show one bad window to be too little proof do the other windows get a say.

Labels belong to documents, not windows. Training therefore alternates between choosing each
document's highest-scoring window and fitting the network to those windows. For clean documents
these are the hardest cases. The evidence for a training window is counted without its own fold, so
the network sees it as it will be for unseen text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adweir.llm import gru
from adweir.llm.arrays import lengths_to_offsets, concat_ranges
from adweir.llm.evidence import NUM_WORD_FEATURES, Evidence, FeatureCounts
from adweir.llm.rows import nest_columns, unnest_columns
from adweir.llm.subwords import extract_subwords
from adweir.llm.text import Words, apply_text_udf
from adweir.llm.training import SampleLimits, collect_examples

TOXICITY_THRESHOLD = 0.7
WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_NGRAM_LENGTHS = (3, 4, 5, 6)
_BUCKET_BITS = 20
_VECTOR_SIZE, _HIDDEN_SIZE = 4, 8
_FOLDS = 8
_BATCH_DOCUMENTS = 64
_WINDOWS_AT_ONCE = 512

# The sparse vectors learn by plain gradient descent, which needs a far higher rate than Adam.
_EMBEDDING_LR_MULTIPLIER = 10

# The weights of a document's summary before any are learned: its worst window alone.
_MAX_POOLING_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class _TextWindows:
    """All windows of some texts. Text ``n`` has the windows ``bounds[n]:bounds[n + 1]``.

    The last window of a text ends with its last word, and a text without words has an empty one.
    """

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in texts], True
        )
        self.vocabulary = extract_subwords(words, _NGRAM_LENGTHS, _BUCKET_BITS)
        last_starts = np.maximum(words.counts - WINDOW_WORDS, 0)
        counts = -(-last_starts // WINDOW_STRIDE) + 1
        owners = np.repeat(np.arange(len(texts)), counts)
        offsets = np.minimum(
            concat_ranges(0, counts) * WINDOW_STRIDE, last_starts[owners]
        )
        self.bounds = lengths_to_offsets(counts)
        self.starts = words.bounds[owners] + offsets
        self.stops = np.minimum(self.starts + WINDOW_WORDS, words.bounds[owners + 1])
        places = self.starts + np.arange(WINDOW_WORDS)[:, None]
        self.is_word = places < self.stops
        # Padding takes the number after the last distinct word.
        numbers = np.append(self.vocabulary.numbers, len(self.vocabulary.word_buckets))
        self.numbers = numbers[np.where(self.is_word, places, -1)]

    def best(self, scores: np.ndarray) -> list[int]:
        """Each text's highest-scoring window."""
        return [
            first + scores[first:end].argmax()
            for first, end in pairwise(self.bounds.tolist())
        ]

    def texts(self, windows: list[int]) -> Iterator[bytes]:
        """The words of some windows."""
        for words in map(slice, self.starts[windows], self.stops[windows]):
            starts = self.words.starts[words]
            stops = self.words.stops[words]
            yield (
                self.words.data[starts[0] : stops[-1]].tobytes() if len(starts) else b""
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Per hash bucket a vector and the counted evidence; the network; the document layer."""

    embeddings: np.ndarray
    evidence: Evidence
    weights: gru.ModelWeights
    summary_weights: np.ndarray

    def probabilities(self, texts: list[bytes]) -> pa.Array:
        """The probability that each text is toxic."""
        windows = _TextWindows(texts)
        scores = gru.sigmoid(self._summaries(windows) @ self.summary_weights)
        return pa.array(np.where(windows.words.counts > 0, scores, 0.0))

    def _summaries(self, windows: _TextWindows) -> np.ndarray:
        """Per text: the top logit, the best one away from it, the log of the mean score, and 1."""
        logits = self._logits(windows).astype(np.float64)
        firsts = windows.bounds[:-1]
        counts = np.diff(windows.bounds)
        best = windows.best(logits)
        is_apart = (
            np.abs(windows.starts - np.repeat(windows.starts[best], counts))
            >= WINDOW_WORDS
        )
        second = np.maximum.reduceat(np.where(is_apart, logits, -np.inf), firsts)
        second = np.where(np.isfinite(second), second, logits[best])
        density = np.log(np.add.reduceat(gru.sigmoid(logits), firsts) / counts + 1e-9)
        return np.column_stack([logits[best], second, density, np.ones(len(counts))])

    def _logits(self, windows: _TextWindows) -> np.ndarray:
        inputs = self._inputs(windows)
        firsts = range(0, windows.bounds[-1], _WINDOWS_AT_ONCE)
        parts = [slice(first, first + _WINDOWS_AT_ONCE) for first in firsts]
        return np.concatenate(
            [self._run(windows, inputs, part).logits for part in parts]
        )

    def _strongest_evidence(self, windows: _TextWindows) -> np.ndarray:
        return (
            self._inputs(windows)[:, 2 * _VECTOR_SIZE :]
            .sum(axis=1)[windows.numbers]
            .max(axis=0)
        )

    def _inputs(self, windows: _TextWindows) -> np.ndarray:
        """A row per distinct word, and a row of zeros for padding."""
        vocabulary = windows.vocabulary
        columns = [
            self.embeddings.take(vocabulary.word_buckets, axis=0),
            vocabulary.mean_over_grams(self.embeddings),
            self.evidence.of_words(vocabulary),
        ]
        return np.pad(np.column_stack(columns), ((0, 1), (0, 0)))

    def _run(
        self, windows: _TextWindows, inputs: np.ndarray, part: slice
    ) -> gru.ForwardPass:
        steps = inputs.take(windows.numbers[:, part], axis=0).transpose(0, 2, 1)
        return gru.ForwardPass(self.weights, steps, windows.is_word[:, part])

    def _learn(
        self,
        windows: _TextWindows,
        labels: np.ndarray,
        stakes: np.ndarray,
        adam: gru.Adam,
        rate: float,
    ) -> None:
        """One step on the logistic loss of single-window texts, weighted by a stake per label."""
        vocabulary = windows.vocabulary
        inputs = self._inputs(windows)
        run = self._run(windows, inputs, slice(None))
        errors = (gru.sigmoid(run.logits) - labels) * stakes[labels] / len(labels)
        by_weight, by_step = run.gradients(errors.astype(np.float32))
        adam.step(by_weight, rate)

        grams, owners = vocabulary.grams()
        for column in range(_VECTOR_SIZE):
            by_word, by_grams = (
                np.bincount(
                    windows.numbers.ravel(), by_step[:, place].ravel(), len(inputs)
                )[:-1]
                for place in (column, column + _VECTOR_SIZE)
            )
            changes = np.append(by_word, (by_grams / vocabulary.gram_counts)[owners])
            changes = (_EMBEDDING_LR_MULTIPLIER * rate * changes).astype(np.float32)
            buckets = np.append(vocabulary.word_buckets, grams)
            np.subtract.at(self.embeddings[:, column], buckets, changes)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the model on a sample within ``limits`` of the documents whose ``label`` is 0 or 1.

    Without examples a text scores 0.5, and with one label only that label is always predicted.
    """
    return fit_toxicity_model(
        *collect_examples(documents, labels, limits, id_column, text_column)
    )


def fit_toxicity_model(
    texts: list[bytes],
    labels: np.ndarray,
    rounds: int = 2,
    steps_per_round: int = 150,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ToxicityModel:
    """Train on texts in random order. Windows that earlier rounds chose stay in use."""
    random = np.random.default_rng(seed)
    weights = gru.initialize_weights(
        2 * _VECTOR_SIZE + NUM_WORD_FEATURES, _HIDDEN_SIZE, random
    )
    embeddings = np.zeros((1 << _BUCKET_BITS, _VECTOR_SIZE), np.float32)
    folds = [
        _split_into_batches(texts[fold::_FOLDS], labels[fold::_FOLDS])
        for fold in range(_FOLDS)
    ]
    counts = [
        _count_features(texts[fold::_FOLDS], labels[fold::_FOLDS])
        for fold in range(_FOLDS)
    ]
    total = sum(counts[1:], counts[0])
    model = ToxicityModel(embeddings, total.evidence(), weights, _MAX_POOLING_WEIGHTS)
    if not texts:
        return model
    views = [replace(model, evidence=(total - counts.pop(0)).evidence()) for _ in folds]
    examples = [
        (view, *batch) for view, batches in zip(views, folds) for batch in batches
    ]

    # Both labels weigh the same, or the network may settle for calling everything clean. The
    # document layer is fitted without weights and so restores the odds of the examples.
    stakes = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
    adam = gru.Adam(weights)
    chosen = []
    steps = rounds * steps_per_round
    for step in range(steps):
        if step % steps_per_round == 0:
            for view, batch, batch_labels in examples:
                windows = _TextWindows(batch)
                scores = (
                    view._logits(windows) if step else view._strongest_evidence(windows)
                )
                chosen.append(
                    (view, list(windows.texts(windows.best(scores))), batch_labels)
                )
        view, batch, batch_labels = chosen[random.integers(len(chosen))]
        view._learn(
            _TextWindows(batch),
            batch_labels,
            stakes,
            adam,
            learning_rate * (1 - step / steps),
        )

    summaries = np.vstack(
        [view._summaries(_TextWindows(batch)) for view, batch, _ in examples]
    )
    targets = np.concatenate([batch_labels for _, _, batch_labels in examples])
    return replace(model, summary_weights=_fit_pooling_weights(summaries, targets))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 from ``threshold`` upwards.

    Every window of a text is scored, however long the text. Null texts and those with nothing but
    white space and punctuation score 0. Rows are scored on their own and without a shuffle, so
    ids, repeated rows and other columns do not matter. The added columns replace any of the same
    name, and an empty table gives an empty result.
    """
    score = col("score")
    scored = nest_columns(
        documents, score=apply_text_udf(model.probabilities, text_column, "double")
    )
    return unnest_columns(
        scored, {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _fit_pooling_weights(summaries: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression, drawn towards the worst window. A curvature bound sets the steps."""
    weights = _MAX_POOLING_WEIGHTS
    curvature = summaries.T @ summaries / 4 + np.eye(len(_MAX_POOLING_WEIGHTS))
    for _ in range(1000):
        errors = gru.sigmoid(summaries @ weights) - labels
        weights = weights - np.linalg.solve(
            curvature, errors @ summaries + weights - _MAX_POOLING_WEIGHTS
        )
    return weights


def _split_into_batches(
    texts: list[bytes], labels: np.ndarray
) -> list[tuple[list[bytes], np.ndarray]]:
    count = -(-len(texts) // _BATCH_DOCUMENTS)
    return [(texts[number::count], labels[number::count]) for number in range(count)]


def _count_features(texts: list[bytes], labels: np.ndarray) -> FeatureCounts:
    return FeatureCounts.of(
        (_TextWindows([text]).vocabulary for text in texts), labels, _BUCKET_BITS
    )
