"""Comparing passages of shingles, for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from adweir.llm.arrays import lengths_to_offsets, is_run_start, sorted_distinct

COMPARISON_BATCH_SIZE = 1 << 14


def flatten_records(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The structs of numbers in all lists as one structured array, and the row of each."""
    structs = lists.flatten()
    fields = [field.to_numpy(zero_copy_only=False) for field in structs.flatten()]
    records = np.asarray(
        np.rec.fromarrays(fields, names=[field.name for field in structs.type])
    )
    return records, np.repeat(np.arange(len(lists)), lists.value_lengths())


def iter_records_by_row(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of structs of numbers as a structured array."""
    records, _ = flatten_records(lists)
    for start, stop in pairwise(lengths_to_offsets(lists.value_lengths()).tolist()):
        yield records[start:stop]


def batch_row_ranges(sizes: np.ndarray, together: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose sizes add up to about ``together``. A larger row stays whole."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // together))
    return pairwise([*starts.tolist(), len(sizes)])


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """True for each of the ``values`` that is ``known``."""
    found = pc.is_in(values.ravel(), pa.array(known))
    return found.to_numpy(zero_copy_only=False).reshape(values.shape)


def similar_starts(
    shingles: np.ndarray,
    starts: np.ndarray,
    shifts: np.ndarray,
    width: int,
    percent: int,
) -> np.ndarray:
    """Those ``starts`` whose passage is similar enough to the one that lies ``shifts`` away."""
    if not len(starts):
        return starts
    passages = sliding_window_view(shingles, width)
    pairs = sorted_distinct(starts * len(shingles) + starts + shifts)
    similar = []
    for first in range(0, len(pairs), COMPARISON_BATCH_SIZE):
        own, source = np.divmod(
            pairs[first : first + COMPARISON_BATCH_SIZE], len(shingles)
        )
        one, other = passages[own], passages[source]
        union = count_distinct(np.hstack([one, other]))
        shared = count_distinct(one) + count_distinct(other) - union
        is_whole = other.all(axis=1)
        similar.append(own[is_whole & (100 * shared >= percent * union)])
    return np.concatenate(similar)


def count_distinct(rows: np.ndarray) -> np.ndarray:
    """The number of distinct values in each row."""
    ordered = np.sort(rows, axis=1)
    return 1 + (ordered[:, 1:] != ordered[:, :-1]).sum(axis=1)
