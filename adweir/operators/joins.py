"""Join utilities: broadcast size checks, Bloom filters, and salting for skewed groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

# The salts used by each group are tracked in a 64-bit mask.
_MAX_SALT = 63

# Size of a narrow row in a broadcast hash table, excluding its string data.
_ROW_OVERHEAD_BYTES = 96

# Maximum Bloom filter size in 64-bit words, regardless of how many values are inserted.
_BLOOM_FILTER_WORDS = 1 << 20


def estimate_broadcast_size(text_column: str) -> Column:
    """Return an aggregate estimating the bytes needed to broadcast ``text_column`` and a few ids."""
    return coalesce(F.sum(octet_length(text_column) + _ROW_OVERHEAD_BYTES), lit(0))


def may_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size``, in bytes, is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return size <= spark._jconf.autoBroadcastJoinThreshold()


def with_bloom_filter_flag(
    df: DataFrame, key: Column | str, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, false only where ``key`` is absent from the single-column ``keys_df``.

    ``df`` is not shuffled, so wide rows can be filtered out before an exact join. The broadcast
    Bloom filter has a fixed maximum size. Its false positive rate is 1% at five million keys and
    rises beyond that, leaving more rows for the exact join.
    """
    word_index, mask = _bloom_index_and_mask(keys_df.columns[0])
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _bloom_index_and_mask(key)
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.withColumn(flag_column, might_contain).drop("_word", "_bits")


def _bloom_index_and_mask(key: Column | str) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 38, 44, 50)
    ]
    bits = [call_function("shiftleft", one, position) for position in positions]
    return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


def join_group_summary(
    df: DataFrame,
    group: Sequence[str],
    summary: Sequence[Column],
    spread_by: Sequence[str],
    having: Column | str = "true",
) -> DataFrame:
    """Join each row to its group's ``summary`` aggregates, keeping groups that satisfy ``having``.

    A window would send an entire group to one task, as would a plain join with an aggregate,
    which adaptive query execution cannot split. Instead, rows are salted by ``spread_by``, and the
    summary is aggregated map-side and replicated only to the salts its group uses. Partitions that
    remain skewed can be split further at runtime. Groups with a null in their key are dropped.
    """
    salted = df.withColumn("_salt", F.hash(*spread_by).bitwiseAND(_MAX_SALT))
    explode_salts_expr = (
        f"explode(filter(sequence(0, {_MAX_SALT}), salt -> getbit(_salt, salt) = 1))"
    )
    summaries = (
        salted.groupBy(*group)
        .agg(*summary, expr("bit_or(shiftleft(1L, _salt)) AS _salt"))
        .filter(having)
        .withColumn("_salt", expr(explode_salts_expr))
    )
    return salted.join(summaries, [*group, "_salt"]).drop("_salt")
