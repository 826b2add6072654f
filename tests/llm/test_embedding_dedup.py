"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adweir.llm.embedding_dedup import EmbeddingOptions, find_near_duplicate_vectors
from adweir.llm.hnsw import HnswGraph
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import find_connected_components


def table(spark, vectors, ids=None):
    vec_ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    columns = {
        "vec_id": vec_ids,
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.standard_normal((1500, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.92, rng))
    duplicates = np.repeat(base_vectors[1:2], 300, axis=0)
    parts = [
        *chain[1:],
        base_vectors,
        duplicates[:40],
        rotate_vectors(duplicates, 0.948, rng),
        3 * rotate_vectors(base_vectors[100:200], 0.9 + 1e-9, rng),
        rotate_vectors(base_vectors[200:300], 0.9 - 1e-9, rng),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    adjacency = (units(vectors) @ units(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = find_connected_components(len(vectors), zip(*np.nonzero(adjacency)))

    two_pass_options = EmbeddingOptions(shards_per_pass=3)
    groups_df, audits_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), two_pass_options
    )
    expected = [
        (n, int(adjacency[n].sum()), component_id, n == component_id)
        for n, component_id in enumerate(components)
    ]
    assert_same_rows(groups_df, expected)
    assert audits_df.filter("recall >= 0.98").count() == audits_df.count() == 16


def test_low_recall_increases_beam_width(spark):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((1200, 48)))
    vectors = np.concatenate(
        [base_vectors, rotate_vectors(base_vectors[:300], 0.91, rng)]
    )
    options = EmbeddingOptions(min_shards=1, degree=4, build_beam=8, first_beam=4)
    groups_df, audits_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), options
    )
    [(_, beam, recall)] = collect_rows(audits_df)
    assert beam > options.first_beam and recall >= options.min_recall
    assert groups_df.filter("NOT kept").count() >= 297


@pytest.mark.parametrize("widest_beam", [512, 16], ids=["widened", "scanned"])
def test_dense_cluster_does_not_mask_low_recall(spark, widest_beam):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.standard_normal((1200, 48)))
    dense_cluster = rotate_vectors(
        np.repeat(base_vectors[-1:], 1500, axis=0), 0.99999, rng
    )
    vectors = np.concatenate(
        [base_vectors, rotate_vectors(base_vectors[:300], 0.905, rng), dense_cluster]
    )
    options = EmbeddingOptions(
        min_shards=1, degree=6, build_beam=12, widest_beam=widest_beam
    )
    groups_df, audits_df = find_near_duplicate_vectors(
        table(spark, vectors.tolist()), options
    )
    assert groups_df.filter("vec_id < 1500 AND NOT kept").count() >= 297
    assert groups_df.filter("component_id = 1199 AND n_links = 1500").count() == 1501
    [(_, beam, recall)] = collect_rows(audits_df)
    assert beam > options.first_beam or recall < options.min_recall


def test_handles_invalid_vectors_duplicate_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 2.0],
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-310, 2e-310],
        [1.0, 2.0, 0.0],
        [5.0],
    ]
    ids = [*range(12), 20, 20, 21, 22, 23, 24, None]
    df = table(spark, [*invalid_vectors, *valid_vectors, [1.0, 2.0]], ids).withColumn(
        "kept", lit("x")
    )
    clustered = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
    ]
    singletons = [(n, 0, n, True) for n in [*range(12), 23, 24, None]]
    assert_same_rows(find_near_duplicate_vectors(df).groups, clustered + singletons)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_vectors(table(spark, [])).groups.isEmpty()


@pytest.mark.parametrize("count", [1, 2, 40, 3000])
def test_hnsw_search_finds_nearest_neighbours(count):
    vectors = units(np.random.default_rng(2).standard_normal((count + 100, 16))).astype(
        "f4"
    )
    indexed = vectors[:count]
    queries = vectors[count:]
    k = min(count, 10)
    nodes, _ = HnswGraph.build(indexed, degree=16, beam=48).search(queries, beam=32)
    exact_neighbours = np.argsort(-queries @ indexed.T, axis=1)[:, :k]
    hit_counts = [
        len(np.intersect1d(*pair)) for pair in zip(nodes[:, :k], exact_neighbours)
    ]
    assert np.mean(hit_counts) >= 0.95 * k
