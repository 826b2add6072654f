"""Streams that monitor typed records without merging them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adweir.operators.reports import advertiser_devices
from adweir.schema import BIGINT, KEY, TEXT, struct_of
from adweir.sources.store import Transaction, Store, Table
from adweir.streaming.runner import StoreStream

# (advertiser, device category) pairs from historical data, and new pairs found by the stream.
HISTORY_PAIRS = Table("history_pairs", struct_of(advertiser=TEXT, device_category=TEXT))
ANNOUNCED_PAIRS = Table("announced_pairs", HISTORY_PAIRS.schema)

# Count deltas per line item from each micro-batch.
COUNT_CHANGES = Table(
    "duplicate_count_changes",
    struct_of(orderid=BIGINT, lineitemid=BIGINT, record_count=BIGINT, new_keys=BIGINT),
)
_MOST_CHANGE_PARTS = 32


def build_new_pair_stream(
    records: DataFrame, history: DataFrame, store: Store
) -> StoreStream:
    """Build a stream that emits each (advertiser, device category) pair not in ``history`` once.

    The history is read only for the first micro-batch, which persists its pairs in the store.
    """

    def append_new_pairs(txn: Transaction, batch_df: DataFrame) -> None:
        if not txn.has(HISTORY_PAIRS):
            txn.append(HISTORY_PAIRS, advertiser_devices(history))
        known_pairs = txn.read(HISTORY_PAIRS).union(txn.read(ANNOUNCED_PAIRS))
        txn.append(ANNOUNCED_PAIRS, advertiser_devices(batch_df).subtract(known_pairs))
        txn.compact(ANNOUNCED_PAIRS)

    pairs = records.select("advertiser", "devicecategory")
    return StoreStream("new_pairs", pairs, store, append_new_pairs, [ANNOUNCED_PAIRS])


def build_duplicate_count_stream(
    records: DataFrame, history: DataFrame, store: Store
) -> StoreStream:
    """Build a stream that counts records and duplicates per line item.

    A record is a duplicate if its key appears in ``history`` or earlier in the stream. Seen keys
    are kept in Spark's state store, so the cost of a micro-batch depends only on its size.
    ``history`` seeds that state. It must be a stream with one row per key that delivers every key
    in its first micro-batch, and it must not pick up the streamed records later.
    """
    stream_keys = records.select(KEY)
    history_keys = history.select(KEY)

    def with_deltas(keys: DataFrame, record_delta: int, key_delta: int) -> DataFrame:
        return keys.withColumns(
            {"record_count": lit(record_delta), "new_keys": lit(key_delta)}
        )

    # Each distinct key counts as new once; a -1 delta cancels that out for historical keys.
    first_seen = with_deltas(stream_keys.union(history_keys).dropDuplicates(), 0, 1)
    deltas = (
        with_deltas(stream_keys, 1, 0)
        .union(first_seen)
        .union(with_deltas(history_keys, 0, -1))
    )

    def append_deltas(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(COUNT_CHANGES, _aggregate_by_line_item(batch_df))
        if len(txn.parts(COUNT_CHANGES)) > _MOST_CHANGE_PARTS:
            txn.replace(COUNT_CHANGES, _aggregate_by_line_item(txn.read(COUNT_CHANGES)))

    return StoreStream("duplicate_keys", deltas, store, append_deltas, [COUNT_CHANGES])


def read_duplicate_counts(store: Store) -> DataFrame:
    """Read the current counts per streamed line item (see ``build_duplicate_count_stream``)."""
    counts = _aggregate_by_line_item(store.read(COUNT_CHANGES))
    return counts.withColumn(
        "duplicates_dropped", col("record_count") - col("new_keys")
    )


def _aggregate_by_line_item(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("record_count", "new_keys")]
    totals = deltas.groupBy("orderid", "lineitemid").agg(*sums)
    return totals.filter("record_count <> 0 OR new_keys <> 0")
