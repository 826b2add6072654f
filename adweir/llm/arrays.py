"""Hashing and index arithmetic on numpy arrays, for the work inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Spans are read eight bytes at a time, so a buffer ends in this.
PADDING = b" " * 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Fixed odd numbers. Multiplying well-mixed hashes by each puts them in an unrelated order."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and at last where they end."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def coverage_counts(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """How many of the half-open ranges hold each index below ``size``."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(changes[:size])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for each value that differs from the one before it."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes, sorting is far quicker than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number from 0 for each value, equal for equal values, and one index per number."""
    numbers, distinct = pd.factorize(values)
    examples = np.empty(len(distinct), np.int64)
    examples[numbers] = np.arange(len(values))
    return numbers, examples


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes. ``data`` must end in ``PADDING``."""
    eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = stops - starts
    hashes = mix64(eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    if len(long := np.flatnonzero(lengths > 8)):
        counts = (lengths[long] - 1) // 8
        owners = np.repeat(long, counts)
        offsets = 8 * concat_ranges(1, counts)
        rest = eight_bytes[starts[owners] + offsets]
        rest &= _LOW_BYTE_MASKS.take(lengths[owners] - offsets, mode="clip")
        rest = mix64(rest + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long] += np.add.reduceat(rest, lengths_to_offsets(counts)[:-1])
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive hashes, by doubling the runs."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        head = hashes[:-step]
        hashes = (head ^ (head >> 29)) * (
            GOLDEN_RATIO_64 + np.uint64(2 * covered)
        ) + hashes[step:]
        covered += step
    return mix64(hashes)
