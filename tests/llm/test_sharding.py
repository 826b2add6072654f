"""Tests for shuffling and sharding with a Feistel permutation."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from adweir.llm.sharding import Permutation, shuffle_into_shards, write_shards
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.mark.parametrize("size", [1, 2, 3, 5, 17, 64, 101, 10_001])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("place", permutation.forward(col("id")))
    ids, positions, restored_ids = zip(
        *collect_rows(permuted_df.select("*", permutation.backward(col("place"))))
    )
    assert sorted(positions) == list(range(size)) and restored_ids == ids


def test_large_permutation_is_evenly_distributed_and_round_trips(spark):
    permutation = Permutation(10**13 + 7)
    permuted_df = spark.range(4000).select(
        permutation.forward(col("id")).alias("place")
    )
    positions, restored_ids = zip(
        *collect_rows(permuted_df.select("*", permutation.backward(col("place"))))
    )
    assert (
        restored_ids == tuple(range(4000))
        and abs(np.corrcoef(positions, restored_ids)[0, 1]) < 0.06
    )
    assert np.histogram(positions, 8, (0, permutation.size))[0].min() > 400


def test_shards_are_balanced_contiguous_and_deterministic(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 0),
        *["same"] * 40,
        *(generate_text(3, n) for n in range(55)),
    ]
    ids = [None, None, *range(6), *[7] * 41, *range(100, 154)]
    df = make_documents_df(spark, texts, ids).withColumns(
        {"position": lit("x"), "Slot": lit("y")}
    )
    sharded_df = shuffle_into_shards(df, 8)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "position",
        "slot",
        "row_number",
        "shard",
    ]
    assert_same_rows(
        sharded_df.select("shard", "slot"), [(n % 8, n // 8) for n in range(103)]
    )
    assert_same_rows(sharded_df.select("doc_id", "text"), zip(ids, texts))
    assert_same_rows(
        shuffle_into_shards(df.repartition(7), 8), collect_rows(sharded_df)
    )
    assert (
        len(
            set(collect_rows(shuffle_into_shards(df, 8, seed=1)))
            & set(collect_rows(sharded_df))
        )
        < 10
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=3").glob("*.parquet"))
    assert [n for file in files for n in pq.read_table(file)["slot"].to_pylist()] == [
        *range(13)
    ]


def test_empty_input_has_no_shards_and_plan_has_no_python_udfs(spark, capsys):
    assert shuffle_into_shards(make_documents_df(spark, []), 8).isEmpty()
    shuffle_into_shards(make_documents_df(spark, ["a"]), 8).explain()
    assert "Python" not in capsys.readouterr().out
