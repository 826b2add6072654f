"""Near-duplicate detection for embeddings using a sharded HNSW index.

Distinct vectors are hash-partitioned into shards, and each shard is indexed once. Shards also serve
as query blocks, and each task searches one graph with one block. A task first measures recall
against brute force and doubles the beam width until recall meets the target. Every candidate is
then verified in double precision. A query that saturates its beam may have any number of matches,
so it falls back to a full shard scan and emits only its match count and enough edges to preserve
connectivity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from adweir.llm.arrays import mix64
from adweir.llm.components import smallest_reachable, union_components
from adweir.llm.hnsw import HnswGraph
from adweir.operators.joins import join_group_summary
from adweir.sources.scratch import materialize, materialization_scope

# Search output has three row types: edges, weighted by the neighbour's duplicate count; exact
# totals of those weights (null neighbour); and one recall audit per search (null node).
_SEARCH_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "node": pa.int64(),
        "neighbour": pa.int64(),
        "weight": pa.int64(),
        "beam": pa.int64(),
        "recall": pa.float64(),
    }
)

# Graphs use single precision, so candidates up to this far below the threshold are also verified.
_ROUNDING_TOLERANCE = 1e-4

_COSINE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class EmbeddingOptions:
    """Settings for the cosine similarity threshold, sharding, HNSW graphs and the recall audit.

    Cost scales with the number of vectors times the number of shards, so set ``shard_values``, the
    number of vector components per shard, as high as task memory allows at 50 bytes per component.
    Each pass searches ``shards_per_pass`` shards per query, which limits shuffle disk usage.
    """

    threshold: float = 0.9
    min_shards: int = 4
    shard_values: int = 4_000_000
    shards_per_pass: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    widest_beam: int = 512
    audit_queries: int = 400
    min_recall: float = 0.98


class VectorGroups(NamedTuple):
    """Per-vector results, plus the ``beam`` and measured ``recall`` of each shard search."""

    groups: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    options: EmbeddingOptions = EmbeddingOptions(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorGroups:
    """Group near-duplicate vectors into connected components by cosine similarity.

    ``groups`` contains the id, ``n_links``, ``component_id`` and ``kept``. ``n_links`` counts the
    other ids that match directly. ``component_id`` is the smallest id in the component, and
    ``kept`` flags the vector with that id. Vectors that are null, empty or all zeros, or contain a
    null or non-finite value, never match. Vectors of different lengths never match each other.
    Rows that share an id are represented by their smallest valid vector and all receive its result.
    Rows with a null id have no component and are kept. Other columns are ignored, and empty input
    returns an empty result.
    """
    df = embeddings.select(col(id_column).cast("bigint"), vector_column).toDF(
        "id", "vector"
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", col("vector").cast("array<double>"))
    with materialization_scope(embeddings.sparkSession, "vectors") as save:
        exact_groups = save(_group_exact_duplicates(df))
        distinct_df = exact_groups.where("id = node").select("id", "vector", "weight")
        num_values = distinct_df.agg(F.sum(size("vector"))).first()[0] or 0
        num_shards = max(
            options.min_shards, math.ceil(num_values / options.shard_values)
        )
        index = save(_build_index(distinct_df, num_shards, options))
        step = options.shards_per_pass
        passes = [
            range(num_shards)[start : start + step]
            for start in range(0, num_shards, step)
        ]
        search_results = [
            save(_search(index, num_shards, offsets, options)) for offsets in passes
        ]
        search_results = reduce(DataFrame.union, search_results)

        edges = search_results.where("node IS NOT NULL").select(
            "node", "shard", "neighbour", "weight"
        )
        exact_total = F.max(when(col("neighbour").isNull(), col("weight")))
        degrees = (
            edges.distinct()
            .groupBy("node", "shard")
            .agg(coalesce(exact_total, F.sum("weight")).alias("others"))
            .groupBy("node")
            .agg(F.sum("others").alias("others"))
        )
        node_summary = save(degrees.join(smallest_reachable(edges), "node", "left"))
        results = exact_groups.drop("vector").join(node_summary, "node", "left")
        component_id = coalesce("component", "node", "id")
        groups = (
            df.select("id")
            .join(results, "id", "left")
            .select(
                col("id").alias(id_column),
                (zeroifnull("others") + zeroifnull(col("weight") - 1)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("id")).alias("kept"),
            )
        )
        audits = search_results.where("node IS NULL").select("shard", "beam", "recall")
        return VectorGroups(
            materialize(groups, "vector-groups"), materialize(audits, "audits")
        )


def _group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Tag valid vectors with their duplicate group's minimum id (``node``) and size (``weight``)."""
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    vectors = df.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    digest = array(*[xxhash64(lit(salt), "vector") for salt in ("high", "low")])
    aggregates = [F.min("id").alias("node"), F.count("*").alias("weight")]
    return join_group_summary(
        vectors.withColumn("digest", digest), ["digest"], aggregates, ["id"]
    )


def _build_index(
    vectors: DataFrame, num_shards: int, options: EmbeddingOptions
) -> DataFrame:
    """Index each shard, adding each vector's ``shard``, position (``place``) and layer ``links``."""

    def build_shard(table: pa.Table) -> pa.Table:
        table = table.take(np.argsort(mix64(table["id"].to_numpy().view(np.uint64))))
        layers = HnswGraph.build(
            _VectorBlock(table).units, options.degree, options.build_beam
        ).layers
        links = [
            [layer[n] for layer in layers if n < len(layer)] for n in range(len(table))
        ]
        table = table.append_column("place", pa.array(np.arange(len(table))))
        return table.append_column(
            "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
        )

    sharded_df = vectors.withColumns(
        {"length": size("vector"), "shard": pmod(xxhash64("id"), lit(num_shards))}
    )
    schema = f"{sharded_df.schema.toNullable().toDDL()}, place bigint, links array<array<int>>"
    return _partition_by_task(sharded_df, col("shard"), num_shards).applyInArrow(
        lambda table: build_shard(table.drop_columns("task")), schema
    )


def _search(
    index: DataFrame, num_shards: int, offsets: range, options: EmbeddingOptions
) -> DataFrame:
    """Match each shard's vectors against the shards at ``offsets`` from it, wrapping around."""

    def search_group(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        tables = (
            _search_shard(queries, nodes, options)
            if len(queries) and len(nodes)
            else []
        )
        return pa.concat_tables(
            [_SEARCH_SCHEMA.empty_table(), *tables], promote_options="default"
        )

    def group_by_task(df: DataFrame, query_shard: Column) -> GroupedData:
        replicated_df = df.withColumn("distance", explode(lit(list(offsets))))
        task_id = query_shard * len(offsets) + col("distance") - offsets[0]
        return _partition_by_task(replicated_df, task_id, num_shards * len(offsets))

    query_blocks = group_by_task(index.drop("links"), col("shard"))
    graphs = group_by_task(
        index.toDF(*index.columns), expr(f"pmod(shard - distance, {num_shards})")
    )
    return query_blocks.cogroup(graphs).applyInArrow(
        search_group, from_arrow_schema(_SEARCH_SCHEMA)
    )


def _partition_by_task(df: DataFrame, task_id: Column, num_tasks: int) -> GroupedData:
    """Group rows with one partition per task id, since data size underestimates compute cost."""
    keyed_df = df.withColumn("task", task_id.cast("int"))
    return keyed_df.repartitionById(num_tasks, "task").groupBy("task", "length")


class _VectorBlock:
    """One shard's vectors, scaled by powers of two to prevent overflow without changing cosines."""

    def __init__(self, table: pa.Table):
        self.shard = table["shard"][0].as_py()
        self.ids = table["id"].to_numpy()
        self.weights = table["weight"].to_numpy()
        values = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
        self.values = np.ldexp(values.astype(np.float64), -exponents)
        self.norms = np.linalg.norm(self.values, axis=1)
        self.units = (self.values / self.norms[:, None]).astype(np.float32)


def _search_shard(
    query_rows: pa.Table, node_rows: pa.Table, options: EmbeddingOptions
) -> Iterator[pa.Table]:
    node_rows = node_rows.sort_by("place")
    queries = _VectorBlock(query_rows.sort_by("place"))
    shard = _VectorBlock(node_rows)
    graph = HnswGraph(shard.units, _unpack_layers(node_rows["links"].combine_chunks()))
    beam, recall = _tune_beam_width(graph, queries.units, options)
    yield pa.table({"shard": [shard.shard], "beam": [beam], "recall": [recall]})

    fallback_rows = np.arange(len(queries.ids))
    if recall >= options.min_recall:
        rows, nodes, fallback_rows = _search_graph(
            graph, queries.units, beam, options.threshold - _ROUNDING_TOLERANCE
        )
        for batch in np.array_split(np.arange(len(rows)), len(rows) // 10_000 + 1):
            src, dst = rows[batch], nodes[batch]
            dot_products = np.einsum("ij,ij->i", queries.values[src], shard.values[dst])
            is_match = (
                dot_products / (queries.norms[src] * shard.norms[dst])
                >= options.threshold
            )
            yield from _emit_bidirectional_edges(
                queries, src[is_match], shard, dst[is_match]
            )
    yield from _brute_force_search(queries, fallback_rows, shard, options.threshold)


def _unpack_layers(links: pa.ListArray) -> list[np.ndarray]:
    layer_counts = links.value_lengths().to_numpy()
    offsets = links.offsets.to_numpy()[:-1]
    layers = [
        links.values.take(offsets[layer_counts > level] + level)
        for level in range(layer_counts.max())
    ]
    return [layer.flatten().to_numpy().reshape(len(layer), -1) for layer in layers]


def _search_graph(
    graph: HnswGraph, queries: np.ndarray, beam: int, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each match's query and node index and, separately, queries that saturate the beam."""
    nodes, similarities = graph.search(queries, beam)
    is_match = similarities >= threshold
    is_saturated = is_match.sum(axis=1) > beam // 4
    rows, columns = np.nonzero(is_match & ~is_saturated[:, None])
    return rows, nodes[rows, columns], np.flatnonzero(is_saturated)


def _tune_beam_width(
    graph: HnswGraph, queries: np.ndarray, options: EmbeddingOptions
) -> tuple[int, float]:
    """Return the narrowest beam that meets ``min_recall``, or else the widest, and its recall.

    Real queries may have few matches, so recall is also measured on worst-case probes: indexed
    vectors rotated in a random direction until their similarity is just above the threshold.
    """
    batch_size = options.audit_queries
    query_batches = [
        queries[start : start + batch_size]
        for start in range(0, len(queries), batch_size)
    ]

    def measure_recalls(beam: int) -> Iterator[float]:
        for probe_batches in (query_batches, _generate_rotated_probes(graph, options)):
            yield _measure_recall(graph, probe_batches, beam, options)

    beam = options.first_beam
    while (
        recall := min(measure_recalls(beam))
    ) < options.min_recall and beam < options.widest_beam:
        beam *= 2
    return beam, recall


def _generate_rotated_probes(
    graph: HnswGraph, options: EmbeddingOptions
) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(0)
    angle = 0.99 * math.acos(options.threshold)
    for _ in range(0, len(graph.vectors), options.audit_queries):
        samples = graph.vectors[
            rng.integers(len(graph.vectors), size=options.audit_queries)
        ]
        orthogonal = rng.standard_normal(samples.shape, np.float32)
        orthogonal -= samples * (orthogonal * samples).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-20
        )
        yield math.cos(angle) * samples + math.sin(angle) * orthogonal


def _measure_recall(
    graph: HnswGraph,
    probe_batches: Iterable[np.ndarray],
    beam: int,
    options: EmbeddingOptions,
) -> float:
    """Return the lower of micro-averaged and macro-averaged recall against brute force.

    Probes that saturate the beam are excluded because the exact scan handles them, not the graph.
    Batches are consumed until ``audit_queries`` probes have been evaluated or none remain.
    """
    hit_counts, true_counts = [], []
    for probes in probe_batches:
        rows, _, saturated = _search_graph(graph, probes, beam, options.threshold)
        unsaturated = np.delete(np.arange(len(probes)), saturated)
        hit_counts += np.bincount(rows, minlength=len(probes))[unsaturated].tolist()
        true_counts += [
            np.sum(graph.vectors @ probe >= options.threshold)
            for probe in probes[unsaturated]
        ]
        if len(hit_counts) >= options.audit_queries:
            break
    recalls = [
        min(hits / count, 1.0)
        for hits, count in zip(hit_counts, true_counts, strict=True)
        if count
    ]
    return min(
        (sum(hit_counts) + 1) / (sum(true_counts) + 1),
        (sum(recalls) + 1) / (len(recalls) + 1),
    )


def _brute_force_search(
    queries: _VectorBlock, rows: np.ndarray, shard: _VectorBlock, threshold: float
) -> Iterator[pa.Table]:
    """Yield exact match counts for the given queries, and only edges that merge components."""
    shard_size = len(shard.ids)
    labels = np.arange(shard_size + len(queries.ids))
    batch_size = max(_COSINE_BATCH_SIZE // shard_size, 1)
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        similarities = (
            queries.values[batch]
            @ shard.values.T
            / np.outer(queries.norms[batch], shard.norms)
        )
        is_match = (similarities >= threshold) & (queries.ids[batch, None] != shard.ids)
        totals = {"node": queries.ids[batch], "weight": is_match @ shard.weights}
        yield pa.table({"shard": np.full(len(batch), shard.shard), **totals})
        while (
            needs_merge := is_match
            & (labels[shard_size + batch, None] != labels[:shard_size])
        ).any():
            src = np.flatnonzero(needs_merge.any(axis=1))
            dst = np.flatnonzero(needs_merge.any(axis=0))
            src, dst = (
                batch[np.append(src, needs_merge.argmax(axis=0)[dst])],
                np.append(needs_merge.argmax(axis=1)[src], dst),
            )
            labels = union_components(labels, shard_size + src, dst)
            yield from _emit_bidirectional_edges(queries, src, shard, dst)


def _emit_bidirectional_edges(
    queries: _VectorBlock, rows: np.ndarray, shard: _VectorBlock, nodes: np.ndarray
) -> Iterator[pa.Table]:
    ids_differ = queries.ids[rows] != shard.ids[nodes]
    endpoints = (queries, rows[ids_differ]), (shard, nodes[ids_differ])
    for (src_block, src), (dst_block, dst) in (endpoints, endpoints[::-1]):
        yield pa.table(
            {
                "shard": np.full(len(src), dst_block.shard),
                "node": src_block.ids[src],
                "neighbour": dst_block.ids[dst],
                "weight": dst_block.weights[dst],
            }
        )
