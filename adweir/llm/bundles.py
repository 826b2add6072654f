"""Shuffle large numbers of small numeric records as binary bundles instead of individual rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from adweir.llm.arrays import mix64, is_run_start

BUNDLE_SCHEMA = "part int, records binary"

_BUNDLE_BATCH_SIZE = 1 << 19


def estimate_partition_count(
    df: DataFrame, column: str, bytes_per_partition: int
) -> int:
    """Estimate a partition count that limits ``column`` bytes per partition and uses all cores."""
    total_bytes = df.agg(F.sum(octet_length(column))).first()[0] or 0
    return max(
        total_bytes // bytes_per_partition + 1,
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive record arrays into batches large enough to bundle efficiently."""
    buffer, num_records = [], 0
    for records in arrays:
        buffer.append(records)
        num_records += len(records)
        if num_records >= _BUNDLE_BATCH_SIZE:
            yield np.frombuffer(bytearray().join(buffer), records.dtype)
            buffer, num_records = [], 0
    if num_records:
        yield np.frombuffer(bytearray().join(buffer), buffer[0].dtype)


def bundle_records(records: np.ndarray, keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """Hash-partition records by ``keys`` and serialize each non-empty partition as one row."""
    partition_ids = (mix64(keys.view(np.uint64)) % np.uint64(parts)).astype(
        np.min_scalar_type(parts)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(partition_ids[order]))
    record_bytes = records.take(order).view(np.uint8).reshape(len(records), -1)
    # Transpose to group bytes by position (byte stream split), so small numbers compress well.
    payloads = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise([*starts, len(record_bytes)])
    ]
    return pa.record_batch(
        {"part": partition_ids[order[starts]].astype(np.int32), "records": payloads}
    )


def unbundle_records(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize bundles into a single array of ``dtype`` records."""
    payloads = bundles["records"].to_pylist()
    byte_matrices = [
        np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
        for payload in payloads
    ]
    return np.ascontiguousarray(np.hstack(byte_matrices).T).reshape(-1).view(dtype)
