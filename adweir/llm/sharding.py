"""Deterministic shuffling of rows into shards using a Feistel permutation of their row numbers.

An integer below ``a * b`` is split into two mixed-radix digits, and each round adds a keyed hash of
one digit to the other. This domain can slightly exceed the row count, so cycle walking permutes
out-of-range results again until they are in range (Black and Rogaway, "Ciphers with arbitrary
finite domains", 2002). A row's shard and slot can therefore be computed from its row number alone,
and vice versa. The implementation uses only Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from adweir.llm.rows import nest_columns, unnest_columns
from adweir.operators.ordering import sort_with_position


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of the integers from 0 to ``size - 1``, keyed by ``seed``."""

    size: int
    seed: int = 0
    rounds: int = 6

    def forward(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(
            index, lambda value: self._feistel(value, range(self.rounds), 1)
        )

    def backward(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        reversed_rounds = range(self.rounds)[::-1]
        return self._walk(
            position, lambda value: self._feistel(value, reversed_rounds, -1)
        )

    def _sides(self) -> tuple[int, int]:
        width = math.isqrt(max(self.size - 1, 0)) + 1
        return max(-(-self.size // width), 1), width

    def _feistel(self, value: Column, rounds: range, sign: int) -> Column:
        height, width = self._sides()

        def apply_round(acc: Column, round_number: Column) -> Column:
            def shift_digit(digit: Column, other_digit: Column, radix: int) -> Column:
                shift = (
                    xxhash64(lit(self.seed).cast("bigint"), round_number, other_digit)
                    % radix
                )
                return pmod(digit + sign * shift, lit(radix))

            high = call_function("div", acc, lit(width))
            low = acc % width
            with_new_high = shift_digit(high, low, height) * width + low
            with_new_low = high * width + shift_digit(low, high, width)
            return when(round_number % 2 == 0, with_new_high).otherwise(with_new_low)

        return aggregate(lit(list(rounds)), value.cast("bigint"), apply_round)

    def _walk(self, start: Column, permute: Callable[[Column], Column]) -> Column:
        """Cycle-walk until in range. About sqrt(size) values are out of range, and none repeats."""

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def finish(value: Column) -> Column:
            # Reference the value in the bound to prevent constant folding, so the large array is
            # built only for the few rows that are still out of range.
            steps = sequence(value * 0, lit(math.prod(self._sides()) - self.size))
            in_range_value = aggregate(steps, value, permute_if_out_of_range)
            return when(value < self.size, value).otherwise(in_range_value)

        return aggregate(lit([1]), permute(start), permute_if_out_of_range, finish)


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``row_number`` in key order and its shuffled ``shard`` and ``slot``.

    Permuted position p maps to slot p div ``num_shards`` of shard p mod ``num_shards``, so shard
    sizes differ by at most one row and slots are contiguous. The result depends on the data and the
    seed, not on input partitioning. Null keys sort first and ties are broken by a hash of the row.
    Duplicate rows each get their own slot, and identical texts are not co-located. Other columns
    may hold nulls or values of any size. Output columns replace existing columns of the same name.
    Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # The last sort key only mitigates skew: it lets identical rows span several range partitions.
    keyed_df = nest_columns(df, key=col(key_column)).withColumns(
        {"content": xxhash64(col("row").cast("string")), "origin": spark_partition_id()}
    )
    numbered_df = sort_with_position(
        keyed_df, [col("key"), col("content"), col("origin")]
    )
    row_number = col("position") - 1
    permuted_position = col("place")
    permuted_df = numbered_df.withColumn(
        "place", Permutation(numbered_df.count(), seed).forward(row_number)
    )
    shard = (permuted_position % num_shards).cast("int")
    slot = call_function("div", permuted_position, lit(num_shards))
    return unnest_columns(
        permuted_df, {"row_number": row_number, "shard": shard, "slot": slot}
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory partitioned by shard, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")
