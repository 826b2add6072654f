"""Tests for retry clusters against connected components found by breadth-first search."""

import random
from collections import defaultdict
from unittest.mock import Mock

from adweir.operators import clusters
from tests.compare import assert_same_rows
from tests.samples import make_df, make_impression


def expected_clusters(edges: list[tuple[str, str]]) -> list[tuple]:
    adjacency = defaultdict(set)
    for keypart, impression_id in edges:
        adjacency["key", keypart].add(("id", impression_id))
        adjacency["id", impression_id].add(("key", keypart))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        keys = [name for node_type, name in component if node_type == "key"]
        rows += [
            (1, 1, key, 1, 1, min(keys), len(keys)) for key in keys if len(keys) > 1
        ]
    return rows


def test_chain_star_and_random_graphs_converge_in_few_iterations(spark, monkeypatch):
    rng = random.Random(3)
    chain_edges = [
        (f"chain{n:04}", f"link{n + step}") for n in range(1000) for step in (0, 1)
    ]
    shared_id_edges = [(f"fan{n}", "shared") for n in range(500)]
    shared_key_edges = [
        (key, f"spoke{n}") for n in range(200) for key in ("zz hub", f"leaf{n}")
    ]
    random_edges = [
        (f"t{rng.randrange(300)}", f"i{rng.randrange(300)}") for _ in range(350)
    ]
    edges = (
        chain_edges
        + shared_id_edges
        + shared_key_edges
        + random_edges
        + chain_edges[:10]
    )
    invalid_edges = [("x", ""), ("y", ""), ("x", None), ("y", None), (None, "shared")]
    rows = [
        make_impression(key, impressionid=impression_id)
        for key, impression_id in edges + invalid_edges
    ]

    iteration_spy = Mock(wraps=clusters._edges_between_leaders)
    monkeypatch.setattr(clusters, "_edges_between_leaders", iteration_spy)
    assert_same_rows(
        clusters.find_retry_clusters(make_df(spark, rows)), expected_clusters(edges)
    )
    assert iteration_spy.call_count <= 16
