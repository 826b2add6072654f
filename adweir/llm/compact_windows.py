"""Compact windows: a single record for all long passages of a text that share a min-hash.

In the Cartesian tree of a hash sequence, the root is the minimum hash and its subtrees are the
subsequences to its left and right. Every passage that lies within a node's subtree and contains the
node has that node as its min-hash. Only about 2n / t of the n nodes have a subtree of t or more
hashes (Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation", 2023).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adweir.llm.arrays import concat_ranges

# Break hash ties by scrambled position to keep the tree shallow for repetitive text.
_SCRAMBLE_MULTIPLIER = 0x9E3779B1
_SCRAMBLE_INVERSE = pow(_SCRAMBLE_MULTIPLIER, -1, 1 << 32)
_HASH_MASK = np.uint64(0xFFFFFFFF00000000)


class Windows(NamedTuple):
    """Tree nodes at ``centre`` whose subtrees span ``start:stop``, relative to ``sequence``."""

    sequence: np.ndarray
    start: np.ndarray
    centre: np.ndarray
    stop: np.ndarray


def scramble_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the tie-breakers for ``build_compact_windows``, given the sequence boundaries."""
    return (
        concat_ranges(0, np.diff(bounds)).astype(np.uint32)
        * np.uint32(_SCRAMBLE_MULTIPLIER)
    ).astype(np.uint64)


def build_compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, tie_breakers: np.ndarray, width: int
) -> Windows:
    """Find each sequence's nodes whose subtrees have at least ``width`` hashes, level by level."""
    sort_keys = np.append(hashes & _HASH_MASK | tie_breakers, _HASH_MASK)
    sequence = np.arange(len(bounds) - 1)
    stop = np.diff(bounds)
    start = np.zeros_like(stop)
    levels = [np.empty((4, 0), np.int64)]
    while (is_wide_enough := stop - start >= width).any():
        sequence = sequence[is_wide_enough]
        start = start[is_wide_enough]
        stop = stop[is_wide_enough]
        range_bounds = _interleave(start + bounds[sequence], stop + bounds[sequence])
        min_keys = np.minimum.reduceat(sort_keys, range_bounds)[::2]
        centre = (min_keys.astype(np.uint32) * np.uint32(_SCRAMBLE_INVERSE)).astype(
            np.int64
        )
        levels.append(np.stack([sequence, start, centre, stop]))
        sequence = np.repeat(sequence, 2)
        start = _interleave(start, centre + 1)
        stop = _interleave(centre, stop)
    return Windows(*np.hstack(levels))


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.stack([first, second], axis=1).ravel()
