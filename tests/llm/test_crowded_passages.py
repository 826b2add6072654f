"""Tests for per-tile search: results against brute force, and the number of comparisons."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from adweir.llm import crowded_passages
from adweir.llm.passage_dedup import PassageOptions

WIDTH = PassageOptions().width
SPAN = 2 * WIDTH - 1


def make_similar_contexts(
    size: int, period: int, variants: int | None = None
) -> list[np.ndarray]:
    """Build periodic contexts from a shared shingle cycle, varying five shingles per period."""
    rng, contexts = np.random.default_rng(period), []
    for member in range(size):
        cycle = np.arange(period)
        variant = member if variants is None else rng.integers(variants)
        offset = 0 if variants is None else rng.integers(min(period - 4, 8))
        cycle[offset : offset + 5] += 1000 * (variant + 1)
        contexts.append(2 * np.resize(cycle, SPAN) + 1)
    return contexts


def make_repetitive_contexts(size: int) -> list[np.ndarray]:
    """Build contexts that repeat a single shingle, except for a unique one at the centre."""
    return [
        np.where(np.arange(SPAN) == WIDTH - 1, 2 * member + 3, 1)
        for member in range(size)
    ]


def search(*tiles: list[np.ndarray]) -> set[tuple[int, int]]:
    """Query all passages with every context as a source and return the (id, start) matches."""
    query_fields = {"centre": WIDTH - 1, "starts": list(range(WIDTH))}
    members = [
        [
            {
                "id": 10_000 * tile + n,
                "centre": None,
                "context": context.astype("u4").tobytes(),
            }
            | role_fields
            for n, context in enumerate(contexts)
            for role_fields in (query_fields, {"starts": None})
        ]
        for tile, contexts in enumerate(tiles)
    ]
    fields = {"id": pa.int64(), "centre": pa.int32(), "context": pa.binary()}
    members_type = pa.list_(pa.struct(fields | {"starts": pa.list_(pa.int64())}))
    batch = pa.record_batch({"members": pa.array(members, members_type)})
    (matches,) = crowded_passages._search_tiles([batch], PassageOptions())
    return {(row["id"], row["start"]) for row in matches.to_pylist()}


def test_tile_search_matches_brute_force():
    tiles = [
        make_similar_contexts(40, period, variants=12) for period in (9, 31, 35, 40, 91)
    ] + [make_repetitive_contexts(5)]
    expected = set()
    for tile, contexts in enumerate(tiles):
        for start in range(WIDTH):
            shingle_sets = [
                set(context[start : start + WIDTH].tolist()) for context in contexts
            ]
            for n, shingles in enumerate(shingle_sets):
                if any(
                    100 * len(shingles & other) >= 75 * len(shingles | other)
                    for other in shingle_sets[:n]
                ):
                    expected.add((10_000 * tile + n, start))
    assert expected and search(*tiles) == expected


@pytest.mark.parametrize(
    "contexts",
    [make_similar_contexts(200, 31), make_repetitive_contexts(200)],
    ids=["periodic", "stutter"],
)
def test_repetitive_contexts_avoid_quadratic_comparisons(contexts, monkeypatch):
    original_similar_starts = crowded_passages.similar_starts
    comparison_counts = []

    def spy_similar_starts(shingles, starts, *args):
        comparison_counts.append(len(starts))
        assert sum(comparison_counts) <= len(contexts) * WIDTH
        return original_similar_starts(shingles, starts, *args)

    monkeypatch.setattr(crowded_passages, "similar_starts", spy_similar_starts)
    assert search(contexts) == set()
