"""Connected components of a graph with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adweir.operators.clusters import connected_components
from adweir.operators.joins import join_group_summary
from adweir.sources.scratch import materialize, materialization_scope

EDGE_SCHEMA = "node bigint, neighbour bigint"
EDGES_PER_TASK = 1_000_000


def smallest_reachable(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest id reachable from it.

    Each partition reduces its edges locally, about ``edges_per_task`` at a time, and the remaining
    graph is contracted across the cluster. The result is materialized.
    """
    with materialization_scope(edges.sparkSession, "links") as save:
        edges = save(
            edges.select("node", "neighbour").filter("node <> neighbour").distinct()
        )
        star_edges = edges.mapInArrow(
            partial(_reduce_edges, at_once=edges_per_task), EDGE_SCHEMA
        )
        labels = join_group_summary(
            connected_components(star_edges),
            group=["component"],
            summary=[F.min("node").alias("smallest")],
            spread_by=["node"],
        ).select("node", col("smallest").alias("component"))
        return materialize(labels, "components")


def union_components(
    labels: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Merge edges into a copy of ``labels``, which maps each index to its component's minimum."""
    labels = labels.copy()
    while (needs_merge := labels[nodes] != labels[neighbours]).any():
        nodes = labels[nodes[needs_merge]]
        neighbours = labels[neighbours[needs_merge]]
        np.minimum.at(
            labels, np.maximum(nodes, neighbours), np.minimum(nodes, neighbours)
        )
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def _reduce_edges(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _to_star_edges(buffer)


def _to_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Connect each node directly to its local component's minimum id, preserving connectivity."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    root_ids = ids[union_components(np.arange(len(ids)), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": ids, "neighbour": root_ids}).filter(ids != root_ids)
