"""Tests for near-duplicate document detection against brute-force Jaccard similarity."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from adweir.llm.buckets import find_shared_key_entries
from adweir.llm.components import smallest_reachable
from adweir.llm.near_dedup import (
    NearDuplicateOptions,
    drop_near_duplicates,
    hamming_components,
    find_near_duplicate_groups,
)
from adweir.operators.clusters import connected_components
from adweir.session import temporary_settings
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    find_connected_components,
    split_words,
)

OPTIONS = NearDuplicateOptions()


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words(text, lower_case=True)
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= 75 * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = find_connected_components(len(shingle_sets), edges)
    return [
        (n, len(shingle_sets[n]), component_id, n == component_id)
        for n, component_id in enumerate(components)
    ]


def build_corpus() -> list[str | None]:
    base_text = generate_text(150, "base")
    long_text = generate_text(200_000, "long")
    chain_words = generate_text(400, "chain").split()
    return [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "two words", "É b", "é b"],
        *[base_text.upper().replace(" ", "\n ")] * 20,
        *[replace_words(base_text, 1 + n % 9, n) for n in range(120)],
        *[" ".join(chain_words[start : start + 100]) for start in range(300, 0, -10)],
        *[generate_text(count, "edge") for count in (104, 79)],
        *[generate_text(count, "under the edge") for count in (104, 78)],
        *[
            generate_text(n, n) + " " + generate_text(12, "footer")
            for n in range(5, 40)
        ],
        *[long_text, replace_words(long_text, 100, "long")],
    ]


@pytest.mark.parametrize(
    "slice_bytes", [OPTIONS.slice_bytes, 16 << 10], ids=["whole", "sliced"]
)
def test_groups_match_brute_force(spark, slice_bytes):
    texts = (
        build_corpus() if slice_bytes == OPTIONS.slice_bytes else build_corpus()[:-2]
    )
    options = replace(OPTIONS, slice_bytes=slice_bytes)
    assert_same_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), options),
        brute_force_near_duplicates(texts),
    )


def test_hamming_join_finds_exactly_the_pairs_within_max_distance(spark):
    rng, signatures = np.random.default_rng(0), []
    for closest_chunk_index in range(OPTIONS.chunks + 1):
        # Worst case: two mismatches in every chunk but one. The last pair exceeds the limit by one.
        original = rng.integers(
            1 << 16, size=(OPTIONS.chunks, OPTIONS.chunk_length), dtype="u2"
        )
        perturbed = original.copy()
        for chunk_index, chunk in enumerate(perturbed):
            chunk[
                rng.permutation(len(chunk))[
                    : 1 if chunk_index == closest_chunk_index else 2
                ]
            ] ^= 1
        signatures += [original.tobytes(), perturbed.tobytes()]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "id bigint, signature binary"
    )
    expected = [(n, n - n % 2) for n in range(2 * OPTIONS.chunks)]
    assert_same_rows(hamming_components(signatures_df, OPTIONS), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(60, 1)
    other_text = generate_text(60, 2)
    texts = [text, text, other_text, other_text, text, None]
    ids = [7, 3, 5, 5, None, 9]
    df = make_documents_df(spark, texts, ids).withColumns(
        {"kept": lit("x"), "id": lit(None)}
    )
    result_df = drop_near_duplicates(df.withColumn("row", lit(1)))
    assert result_df.columns == ["doc_id", "text", "kept", "id", "row"]
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(n, "x") for n in (3, 5, None, 9)]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_rejects_similarity_threshold_too_low_for_signatures():
    with pytest.raises(ValueError, match="miss"):
        NearDuplicateOptions(similarity_percent=40)


@pytest.mark.parametrize("links_per_task", [0, 1000], ids=["contracted", "united"])
def test_contraction_and_union_find_yield_same_components(spark, links_per_task):
    edges = [(n, n + 3) for n in range(14) if n % 3] + [(20, 20), (21, 18), (18, 21)]
    result_df = smallest_reachable(
        spark.createDataFrame(edges, ["node", "neighbour"]), links_per_task
    )
    nodes = {n for edge in edges for n in edge} - {20}
    components = find_connected_components(22, edges)
    assert_same_rows(result_df, [(node, components[node]) for node in nodes])


def test_small_graph_uses_edge_pruning_then_distributed_contraction(spark, monkeypatch):
    edge_counts = []

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        "adweir.llm.components.connected_components", spy_connected_components
    )
    edges = list(combinations(range(40), 2))
    result_df = smallest_reachable(spark.createDataFrame(edges, ["node", "neighbour"]))
    assert_same_rows(result_df, [(node, 0) for node in range(40)])
    assert len(edge_counts) == 1 and edge_counts[0] < len(edges) / 2


def test_skewed_key_is_spread_across_partitions(spark):
    def generate_keys(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield pa.record_batch({"key": np.where(ids % 3, -1, ids), "id": ids})

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shared_df = find_shared_key_entries(
            spark.range(30_000), generate_keys, "key bigint, id bigint"
        )
        partition_sizes = [
            size
            for _, size in collect_rows(shared_df.groupBy(spark_partition_id()).count())
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6_000


def test_duplicate_rows_do_not_merge_unrelated_buckets(spark):
    def generate_keys(batches):
        for batch in batches:
            yield pa.record_batch(
                {"key": batch["id"].to_numpy() // 2, "id": batch["id"]}
            )

    duplicated_df = spark.range(200).union(spark.range(200))
    shared_df = find_shared_key_entries(
        duplicated_df, generate_keys, "key bigint, id bigint"
    )
    assert [size for _, size in collect_rows(shared_df.groupBy("bucket").count())] == [
        4
    ] * 100
