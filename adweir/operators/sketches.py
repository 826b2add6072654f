"""Sketches and sampling as low-cost alternatives to exact computation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    substring_index,
)

from adweir.functions.clock import event_day
from adweir.functions.keys import key_hash
from adweir.schema import REVENUE

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^16 HyperLogLog registers give a standard error of about 0.4%.
_HLL_PRECISION_BITS = 16

# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_NUM_MERGE_GROUPS = 256

# A Bloom filter block has eight 64-bit words. 40 keys per block give about 0.4% false positives.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 40


def is_finite(column_name: str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return coalesce(F.abs(column_name) < math.inf, lit(False))


def _merge_group_id() -> Column:
    return spark_partition_id() % _NUM_MERGE_GROUPS


def estimate_duplicates(batch: DataFrame) -> DataFrame:
    """Estimate distinct keys and duplicates per arrival day. The overall total has a null day."""
    sketches = (
        batch.select(
            event_day("received_at").alias("day"),
            key_hash("distinct").alias("key"),
            _merge_group_id().alias("group"),
        )
        .groupBy("day", "group")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("key", _HLL_PRECISION_BITS).alias("keys"),
        )
    )
    total_placeholder = batch.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("rows")
    )
    row_count = F.sum("rows")
    distinct_count = least(hll_sketch_estimate(hll_union_agg("keys", True)), row_count)
    return (
        sketches.withColumn("received_day", explode(array("day", lit(None))))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("received_day")
        .agg(row_count.alias("record_count"), distinct_count.alias("distinct_keys"))
        .withColumn("duplicate_estimate", col("record_count") - col("distinct_keys"))
    )


def estimate_revenue_quantiles(
    impressions: DataFrame,
    quantiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of each buyer's finite revenue values, with one column per quantile."""
    estimates = percentile_approx(
        REVENUE, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        impressions.filter(is_finite(REVENUE))
        .groupBy("buyer")
        .agg(
            count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_frequent_line_items(batch: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all line items with at least ``min_share`` of a batch, and none with under half of that.

    A frequent-items sketch that tracks 20 / min_share items has an error below min_share / 5
    regardless of cardinality, so a threshold of 0.75 * min_share is safe.
    """
    max_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    items = batch.dropna(subset=["orderid", "lineitemid"]).select(
        concat_ws(" ", "orderid", "lineitemid").alias("item"),
        _merge_group_id().alias("group"),
    )
    sketches = items.groupBy("group").agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
    )
    # Spark cannot combine zero sketches. Grouping by a constant skips the combine on empty input.
    combined = sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_records"),
        expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    top_items = combined.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return top_items.filter(
        col("count") >= 0.75 * min_share * col("total_records")
    ).select(
        substring_index("item", " ", 1).cast("bigint").alias("orderid"),
        substring_index("item", " ", -1).cast("bigint").alias("lineitemid"),
        col("count").alias("estimated_records"),
        "total_records",
    )


def sample_keys(df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Deterministically sample about ``fraction`` of the keys by hash, keeping all their rows."""
    num_buckets = 1 << 32
    return df.filter(
        pmod(key_hash("sample"), lit(num_buckets)) < int(fraction * num_buckets)
    )


def build_bloom_filter(stored: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter using under two bytes per key, with one row per block.

    The filter is a table, so it is built, stored and joined in parallel at any size. The layout
    follows Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007.
    """
    block_count = max(1, math.ceil(stored.count() / _KEYS_PER_BLOCK))
    words = [
        bit_or(_bloom_bit_mask(index)).alias(word)
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    ]
    blocks = _with_bloom_position(stored, block_count).groupBy("block").agg(*words)
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_stored``, which is false only for keys that are definitely not in the filter."""
    first_block = bloom_filter.select("block_count").first()
    hashed = _with_bloom_position(df, first_block.block_count if first_block else 1)
    bit_checks = [
        col(word).bitwiseAND(_bloom_bit_mask(index)) != 0
        for index, word in enumerate(_BLOOM_WORD_COLUMNS)
    ]
    maybe_stored = coalesce(reduce(lambda acc, x: acc & x, bit_checks), lit(False))
    return hashed.join(bloom_filter, "block", "left").select(
        *df.columns, maybe_stored.alias("maybe_stored")
    )


def _with_bloom_position(df: DataFrame, block_count: int) -> DataFrame:
    block = pmod(key_hash("filter block"), lit(block_count))
    return df.withColumns({"block": block, "_bits": key_hash("filter bits")})


def _bloom_bit_mask(word_index: int) -> Column:
    """Return the key's bit mask for one word of its block, selected by six bits of its hash."""
    return expr(f"shiftleft(1L, int(shiftright(_bits, {6 * word_index}) & 63))")
