"""Hashed word and character n-gram features for the text models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from adweir.llm.arrays import lengths_to_offsets, factorize, concat_ranges
from adweir.llm.text import Words

# Bucket 0 is reserved for missing features, and its weights stay zero.
NO_FEATURE = 0

_NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)


class Subwords(NamedTuple):
    """Hashed features for the distinct words in a batch of texts.

    ``numbers[n]`` is the distinct-word index of word ``n``. Distinct word ``k`` has the bucket
    ``word_buckets[k]`` and the columns ``bounds[k]:bounds[k + 1]`` of ``gram_buckets``, which has
    one row per n-gram length. ``gram_counts[k]`` of those entries are valid n-grams.
    """

    numbers: np.ndarray
    word_buckets: np.ndarray
    gram_buckets: np.ndarray
    bounds: np.ndarray
    gram_counts: np.ndarray

    def mean_over_grams(self, table: np.ndarray) -> np.ndarray:
        """Average the rows of ``table`` indexed by each distinct word's n-gram buckets."""
        totals = table.take(self.gram_buckets[0], axis=0)
        for buckets in self.gram_buckets[1:]:
            totals += table.take(buckets, axis=0)
        return (np.add.reduceat(totals, self.bounds[:-1]).T / self.gram_counts).T

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket and distinct-word index of every n-gram."""
        word_indices = np.repeat(
            np.arange(len(self.word_buckets)), np.diff(self.bounds)
        )
        rows, columns = np.nonzero(self.gram_buckets)
        return self.gram_buckets[rows, columns], word_indices[columns]


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned hashes to buckets by their top ``bits`` bits, never returning ``NO_FEATURE``."""
    return np.maximum(hashes >> (8 * hashes.itemsize - bits), 1).astype(np.intp)


def extract_subwords(words: Words, ngram_lengths: Sequence[int], bits: int) -> Subwords:
    """Hash each distinct word and its character n-grams, using spaces as word boundary markers."""
    word_codes, unique_indices = factorize(words.hashes)
    padded_lengths = words.stops[unique_indices] - words.starts[unique_indices] + 1
    word_bytes = words.data[
        concat_ranges(words.starts[unique_indices] - 1, padded_lengths)
    ]
    word_bytes[lengths_to_offsets(padded_lengths)[:-1]] = ord(" ")
    text = word_bytes.tobytes().decode(errors="replace") + " " * max(ngram_lengths)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    offsets = np.flatnonzero(code_points == ord(" "))[: len(unique_indices) + 1]

    num_chars = offsets[-1]
    span_lengths = np.diff(offsets)
    remaining_chars = np.repeat(offsets[1:] + 1, span_lengths) - np.arange(num_chars)
    hashes = np.zeros(num_chars, np.uint32)
    ngram_buckets = []
    for length in range(1, max(ngram_lengths) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[length - 1 :][:num_chars]
        ) * _NGRAM_MULTIPLIER
        if length in ngram_lengths:
            ngram_buckets.append(
                hash_to_bucket(hashes, bits) * (length <= remaining_chars)
            )
    ngram_counts = sum(
        np.maximum(span_lengths + 2 - length, 0) for length in ngram_lengths
    )
    word_buckets = hash_to_bucket(words.hashes[unique_indices], bits)
    return Subwords(
        word_codes,
        word_buckets,
        np.stack(ngram_buckets),
        offsets,
        np.maximum(ngram_counts, 1).astype(np.float32),
    )
