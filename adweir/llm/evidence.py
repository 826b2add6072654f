"""Score how strongly each hashed word and n-gram predicts label 1, using labelled text counts.

The first score, a log frequency ratio, needs many examples and can be skewed by a few long texts.
The second, a surprise score, measures how unlikely a feature is to occur in that many positive
texts by chance, given their lengths. It can detect a feature from only a few examples, especially
short ones, which have few other features that could explain the label.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from adweir.llm.subwords import Subwords

NUM_WORD_FEATURES = 5

# Smoothing pseudocount for every feature, split between labels in proportion to their total counts.
_PRIOR_COUNT = 20

# With this many features, log-likelihood ratios of about this size often occur by chance.
_CHANCE_SURPRISE = 8


@dataclass(frozen=True)
class Evidence:
    """Log-ratio and surprise scores per hash bucket. Both are 0 for unseen features."""

    log_ratios: np.ndarray
    surprises: np.ndarray

    def of_words(self, vocabulary: Subwords) -> np.ndarray:
        """Return ``NUM_WORD_FEATURES`` columns of word and n-gram scores for each distinct word."""
        word_buckets = vocabulary.word_buckets
        ngram_buckets = vocabulary.gram_buckets
        offsets = vocabulary.bounds[:-1]
        ngram_ratios = self.log_ratios.take(ngram_buckets)
        columns = [
            self.log_ratios.take(word_buckets),
            np.maximum.reduceat(ngram_ratios.max(axis=0), offsets),
            np.add.reduceat(ngram_ratios.sum(axis=0), offsets) / vocabulary.gram_counts,
            self.surprises.take(word_buckets),
            np.maximum.reduceat(
                self.surprises.take(ngram_buckets).max(axis=0), offsets
            ),
        ]
        return np.column_stack(columns)


@dataclass(frozen=True)
class FeatureCounts:
    """Feature counts that support addition and subtraction. Each word counts once per text.

    ``uses`` has one row per label and one column per bucket. ``holders`` counts the positive
    (label 1) texts containing each bucket, and ``log_sizes`` sums the logs of their word counts.
    """

    uses: np.ndarray
    holders: np.ndarray
    log_sizes: np.ndarray
    marked_texts: int
    words: int

    @classmethod
    def of(
        cls, texts: Iterable[Subwords], labels: np.ndarray, hash_bits: int
    ) -> FeatureCounts:
        """Count features across texts, each hashed separately to ``hash_bits`` bits."""
        counts = np.zeros((2, 1 << hash_bits), np.float32)
        total_words = 0
        doc_freqs, log_sizes = np.zeros_like(counts)
        for text, label in zip(texts, labels, strict=True):
            buckets = np.append(text.word_buckets, text.grams()[0])
            num_words = len(text.word_buckets)
            np.add.at(counts[label], buckets, np.float32(1))
            total_words += num_words
            if label and num_words:
                doc_freqs[buckets] += 1
                log_sizes[buckets] += math.log(num_words)
        return cls(counts, doc_freqs, log_sizes, int(labels.sum()), total_words)

    def __add__(self, other: FeatureCounts) -> FeatureCounts:
        return FeatureCounts(*map(np.add, vars(self).values(), vars(other).values()))

    def __sub__(self, other: FeatureCounts) -> FeatureCounts:
        return FeatureCounts(
            *map(np.subtract, vars(self).values(), vars(other).values())
        )

    def evidence(self) -> Evidence:
        """Compute the log-ratio and surprise scores for every bucket."""
        return Evidence(self._log_ratios(), self._surprises())

    def _log_ratios(self) -> np.ndarray:
        """Return positive-to-negative log frequency ratios, shrunk towards 0 for rare buckets."""
        priors = (self.uses.sum(axis=1, keepdims=True) + 1) / (self.uses.sum() + 2)
        negative, positive = np.log1p(self.uses / (_PRIOR_COUNT * priors))
        return (positive - negative) / 2

    def _surprises(self) -> np.ndarray:
        """Score each bucket by the log-likelihood ratio of its positive-text rate vs. base rate."""
        buckets = np.flatnonzero(self.holders)
        doc_freqs = self.holders[buckets]
        base_rate = (self.uses[0, buckets] + doc_freqs) / self.words
        positive_rate = doc_freqs / (self.marked_texts + 1)
        expected_rate = -np.expm1(
            -base_rate * np.exp(self.log_sizes[buckets] / doc_freqs)
        )
        llr = doc_freqs * np.log(positive_rate / expected_rate) + (
            self.marked_texts - doc_freqs
        ) * np.log1p(-positive_rate)
        scores = np.zeros_like(self.holders)
        scores[buckets] = np.log1p(np.maximum(llr, 0) / _CHANCE_SURPRISE)
        return scores
