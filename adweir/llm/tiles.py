"""Pairwise matching within groups of any size, with bounded tasks and no materialized pairs.

A small group fits in one tile. A large group is split into slices, and each slice is first compared
with the next, which connects a group of near-duplicates at linear cost. Members still outside the
group's largest connected component are then compared with every slice, so no edge that affects
connectivity is missed. Each tile emits a spanning forest, so it has fewer edges than members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from adweir.llm.arrays import lengths_to_offsets
from adweir.llm.components import EDGE_SCHEMA, smallest_reachable
from adweir.sources.scratch import materialization_scope

# A matcher takes a tile's payloads and returns a predicate that compares one member with many.
Test = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[list[bytes]], Test]

SLICE_BYTES = 2 << 20

# Every member counts as at least this many bytes, which bounds the comparisons per tile.
_MIN_MEMBER_BYTES = 1 << 10

# In a ring of at most this many slices, every pair of slices is adjacent.
_SMALL_RING_SIZE = 3


def find_components_within_groups(
    members: DataFrame, matcher: Matcher, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return the connected components of within-group matches, in ``smallest_reachable`` format.

    ``members`` is a materialized DataFrame of ``group``, ``id`` and a binary ``payload``. An id may
    belong to multiple groups, in which case its component spans all of them.
    """
    weight = greatest(length("payload"), lit(_MIN_MEMBER_BYTES)) / slice_bytes
    members = members.withColumns({"weight": weight, "component": col("id")})
    with materialization_scope(members.sparkSession, "tiles") as materialize:
        slice_counts = members.groupBy("group").agg(
            ceil(F.sum("weight")).alias("slices")
        )
        large_groups = materialize(slice_counts.filter("slices > 1"))
        sliced = members.join(large_groups, "group", "left").fillna({"slices": 1})
        current_slice = _assign_slice("slices")
        next_slice = (_assign_slice("slices") + 1) % col("slices")
        ring_tiles = when(
            col("slices") > 2, array(current_slice, next_slice)
        ).otherwise(array(lit(0)))
        components = smallest_reachable(
            _find_edges_in_tiles(sliced, ring_tiles, matcher)
        )

        unresolved_groups = large_groups.filter(col("slices") > _SMALL_RING_SIZE)
        if unresolved_groups.isEmpty():
            return components
        labelled = materialize(
            members.join(unresolved_groups, "group")
            .join(components.toDF("id", "reached"), "id", "left")
            .withColumn("component", coalesce("reached", "id"))
        )
        labelled = labelled.join(
            materialize(_find_disconnected_groups(labelled)), "group"
        )
        edges = _find_edges_in_tiles(labelled, _unmatched_vs_all_tiles(), matcher)
        return smallest_reachable(edges.union(components))


def _assign_slice(count_column: str) -> Column:
    return pmod(xxhash64(lit(count_column), "id"), col(count_column))


def _find_disconnected_groups(members: DataFrame) -> DataFrame:
    """Return each disconnected group's largest component and the slice count for the remainder."""
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    num_unmatched_slices = greatest(ceil(F.sum("weight") - F.max("weight")), lit(1))
    groups = components.groupBy("group").agg(
        count("*").alias("components"),
        max_by("component", "weight").alias("main"),
        num_unmatched_slices.alias("stray_slices"),
    )
    return groups.filter("components > 1")


def _unmatched_vs_all_tiles() -> Column:
    """Return a member's tile ids in a grid of unmatched slices (rows) by all slices (columns)."""
    width = col("slices")
    height = col("stray_slices")
    column_tiles = sequence(_assign_slice("slices"), height * width - 1, width)
    row_start = _assign_slice("stray_slices") * width
    row_and_column_tiles = array_union(
        sequence(row_start, row_start + width - 1), column_tiles
    )
    return when(col("component") == col("main"), column_tiles).otherwise(
        row_and_column_tiles
    )


def _find_edges_in_tiles(
    members: DataFrame, tiles: Column, matcher: Matcher
) -> DataFrame:
    return (
        members.select(
            "group", explode(tiles).alias("tile"), "id", "component", "payload"
        )
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list(struct("id", "component", "payload")).alias("members"))
        .select("members")
        .mapInArrow(partial(_build_spanning_edges, matcher=matcher), EDGE_SCHEMA)
    )


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, components, payloads = batch["members"].flatten().flatten()
        ids = ids.to_numpy()
        components = components.to_numpy()
        parents = np.arange(len(ids))
        for start, stop in pairwise(
            lengths_to_offsets(batch["members"].value_lengths()).tolist()
        ):
            predicate = matcher(payloads[start:stop].to_pylist())
            parents[start:stop] = start + _build_spanning_forest(
                components[start:stop], predicate
            )
        has_parent = ids != ids[parents]
        yield pa.record_batch(
            {"node": ids[has_parent], "neighbour": ids[parents[has_parent]]}
        )


def _build_spanning_forest(components: np.ndarray, predicate: Test) -> np.ndarray:
    """Return each member's parent index (its own for a root). Only unvisited members are tested."""
    parents = np.arange(len(components))
    unvisited = parents.copy()
    frontier = []
    visited_components = set()
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        member = frontier.pop()
        if components[member] not in visited_components:
            visited_components.add(components[member])
            is_same_component = components[unvisited] == components[member]
            frontier += unvisited[is_same_component].tolist()
            unvisited = unvisited[~is_same_component]
        if len(unvisited) and (matches := predicate(member, unvisited)).any():
            parents[unvisited[matches]] = member
            frontier += unvisited[matches].tolist()
            unvisited = unvisited[~matches]
    return parents
