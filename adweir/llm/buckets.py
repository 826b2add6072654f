"""Find hash keys shared by multiple documents in a single skew-resistant shuffle.

Most keys belong to one document, and sorting by key finds those that do not. A hot key would send
all its entries to one task, so the task that generates the entries counts them first. A key that
occurs many times there is known to be shared. The task then sends one marker entry to the key's
unsalted partition and salts the remaining entries to spread them across partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64, zeroifnull

from adweir.llm.arrays import is_run_start, concat_ranges

Batches = Iterator[pa.RecordBatch]

_COUNT_BATCH_SIZE = 1 << 19
_HOT_KEY_THRESHOLD = 8


def find_shared_key_entries(
    documents_df: DataFrame, make_entries: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Generate ``key`` and ``id`` entries, keeping at least those whose key has multiple ids.

    The added ``bucket`` column is a surrogate for the key. Non-hot keys with exactly the same ids
    get the same bucket, so downstream steps can process those ids once.
    """
    # Sort first so that a retried task counts the same entries together.
    entries_df = documents_df.sortWithinPartitions("id").mapInArrow(
        partial(_generate_salted_entries, make_entries=make_entries),
        f"{schema}, lane int",
    )
    window = Window.partitionBy("key", zeroifnull("lane"))
    is_hot_key = count("lane").over(window) > 0
    min_id = F.min("id").over(window)
    max_id = F.max("id").over(window)
    # Sum the hashes, because XOR would cancel out the ids of duplicate rows.
    ids_hash = xxhash64(min_id, max_id, F.sum(F.hash("id")).over(window))
    bucket = when(is_hot_key, col("key")).otherwise(ids_hash)
    flagged_df = entries_df.withColumns(
        {"is_shared": is_hot_key | (min_id < max_id), "bucket": bucket}
    )
    return flagged_df.filter("is_shared").drop("is_shared", "lane")


def _generate_salted_entries(
    batches: Batches, make_entries: Callable[[Batches], Batches]
) -> Batches:
    buffer = []
    for entries in make_entries(batches):
        buffer.append(entries)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield from _salt_hot_keys(buffer)
            buffer = []
    if buffer:
        yield from _salt_hot_keys(buffer)


def _salt_hot_keys(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Add a ``lane`` salt: sequential from 0 (the marker entry) per hot key, otherwise null."""
    entries = pa.Table.from_batches(batches)
    entries = entries.take(np.argsort(entries["key"].to_numpy(), kind="stable"))
    key_counts = np.diff(
        np.flatnonzero(is_run_start(entries["key"].to_numpy())), append=len(entries)
    )
    salts = pa.array(
        concat_ranges(0, key_counts).astype(np.int32),
        mask=np.repeat(key_counts < _HOT_KEY_THRESHOLD, key_counts),
    )
    return entries.append_column("lane", salts).to_batches(1 << 16)
