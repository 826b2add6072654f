"""Global sorting and consecutive row numbering without a single-partition shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from adweir.schema import KEY
from adweir.sources.scratch import checkpoint_dataframe

# monotonically_increasing_id stores the row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33

# Spark pads part file numbers to five digits, so only this many sort correctly by name.
_MAX_RANGE_PARTITIONS = 100_000


def sort_with_position(df: DataFrame, sort_exprs: Sequence[Column]) -> DataFrame:
    """Sort rows globally and prepend a 1-based ``position`` column.

    Range partitions are sorted in parallel and only their row counts are collected. Spark samples
    to pick the range bounds, so the sorted rows are checkpointed before those counts are used.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = [_MAX_RANGE_PARTITIONS] if num_partitions > _MAX_RANGE_PARTITIONS else []
    return with_presorted_position(
        df.repartitionByRange(*limit, *sort_exprs).sortWithinPartitions(*sort_exprs)
    )


def with_presorted_position(df: DataFrame) -> DataFrame:
    """Prepend a 1-based ``position`` column to an already sorted DataFrame."""
    checkpointed = checkpoint_dataframe(
        df.withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    position = partition_offset + col("_serial") % (1 << _ROW_OFFSET_BITS)
    return checkpointed.select(position.alias("position"), *df.columns)


def sort_newest_first(impressions: DataFrame) -> DataFrame:
    """Sort and number impressions by descending time, nulls last, breaking ties by key."""
    return sort_with_position(
        impressions, [desc_nulls_last("time"), *map(asc_nulls_last, KEY)]
    )
