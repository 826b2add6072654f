"""Chunked text processing for Spark tasks and vectorized word tokenization.

Words are delimited by ASCII whitespace: space and the control characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from adweir.llm.arrays import (
    PADDING,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    hash_spans,
    find_true_runs,
)

SHINGLE_WORDS = 5

# Target chunk size. Chunking bounds task memory and improves CPU cache locality.
CHUNK_BYTES = 1 << 20


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``id`` and ``text`` (as UTF-8 bytes), dropping rows with a null id."""
    return documents.select(
        col(id_column).cast("bigint").alias("id"),
        col(text_column).cast("binary").alias("text"),
    ).filter(col("id").isNotNull())


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return contiguous row slices of about ``chunk_bytes`` each. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    _, starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // chunk_bytes, return_index=True
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary column to a list of bytes, replacing nulls with empty bytes."""
    return [text or b"" for text in texts.to_pylist()]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split record batches into chunks and yield each chunk with its ``text`` values."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            yield batch[row_slice], as_bytes(batch["text"][row_slice])


def apply_text_udf(
    func: Callable[[list[bytes]], pa.Array], text_column: str, return_type: str
) -> Column:
    """Apply ``func`` to ``text_column`` in chunks, using an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(as_bytes(texts[row_slice])) for row_slice in chunk_slices(texts)]
        )

    # Mark as nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        col(text_column).cast("binary")
    )


class Words:
    """The words in a batch of texts, stored as spans of a shared buffer.

    Text ``n`` starts at ``data[text_starts[n]]`` and contains words ``bounds[n]:bounds[n + 1]``.
    """

    def __init__(self, texts: list[bytes], lower_case: bool = False):
        joined = b" ".join([*texts, PADDING])
        self.data = np.frombuffer(joined.lower() if lower_case else joined, np.uint8)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.starts, self.stops = find_true_runs(
            (self.data != 32) & (self.data - np.uint8(9) > 4)
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.hashes = hash_spans(self.data, self.starts, self.stops)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and the per-text offsets into them.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        pad_offsets = (width - 1) * np.arange(len(self.bounds))
        padded_hashes = np.zeros(len(self.hashes) + pad_offsets[-1] + width, np.uint64)
        starts = (self.bounds + pad_offsets)[:-1]
        padded_hashes[concat_ranges(starts, self.counts)] = self.hashes
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return rolling_hashes(padded_hashes, width)[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)
